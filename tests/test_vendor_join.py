"""Tests for the strategy used to join vendor data to documents in a large ledger. Input data is synthetic."""

from tallytrace import session
from tallytrace.distributed.scratch import materialize
from tallytrace.operators.graph import vendor_postings
from tallytrace.plans.inputs import ledger_graph
from tests.ledgers import make_line, write_tables


def test_vendor_join_uses_shuffled_hash_join_without_sorting(
    spark, tmp_path, monkeypatch, as_if_large
):
    lines = [make_line(f"{n}", n, vendor=None if n % 3 else "V1") for n in range(60)]
    data_dir = write_tables(tmp_path, ledger_lines=lines)
    monkeypatch.setattr(
        session,
        "TASK_BYTES",
        (tmp_path / "ledger_lines.parquet").stat().st_size - 1,
        raising=False,
    )
    graph = ledger_graph(spark, data_dir)

    joined_df = materialize(graph.documents).join(
        vendor_postings(graph).select("doc_id", "vendor_id"), "doc_id", "left"
    )
    vendor_by_doc = {row.doc_number: row.vendor_id for row in joined_df.collect()}

    assert vendor_by_doc == {line["belegnummer"]: line["kreditor"] for line in lines}
    final_plan = (
        joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert "ShuffledHashJoin" in final_plan and "Sort " not in final_plan
