"""Small test corpora. All texts, hosts and addresses are synthetic."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "key",
    "Size",
    "score",
    "n_words",
    "n_tokens",
    "kept",
    "host",
    "lines",
    "_word",
    "a.b",
)

_SYLLABLES = (
    "ka lo mi ren stu vé gra pol xi dan ßu wek tor ny bea qui fa ho jul zem".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "One  two\tTHREE",
    " one two three ",
    "it's 12,345.6!? they'll\n\n\nsay:  'tis \x00\x1c\x1f odd",
    "no\u00a0 break\u0085 wide\u3000 \u2028\nspace",
    "Ünï çödé 世界 🙂👍🏽 e\u0301 ΑΒΓ",
    "end\n\n<|endoftext|>  <|endoftext|>. next",
    "a" * 5000,
    "again " * 3000,
    "\n".join(generate_text(seed, 400) for seed in range(1000, 1100)),
]

# The edge-case texts, plus two null ids, one id with two different texts, and a duplicate row.
EDGE_CASE_ROWS = [
    *(
        (1000 + index, text, None if index % 3 == 0 else "odd")
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, generate_text(-1, 30), "odd"),
    (None, None, None),
    (-5, generate_text(-2, 30), "odd"),
    (-5, generate_text(-3, 30), ""),
    *[(2**62, generate_text(-4, 30), "odd")] * 2,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(
    texts: Iterable[str | None], source: str = "main", first_id: int = 0
) -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts, first_id)]


def to_arrow_table(rows: Sequence[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, with the ``CONFLICTING_COLUMNS`` added."""
    documents = spark.createDataFrame(to_arrow_table(rows)).repartition(3)
    return documents.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def write_documents(data_dir: Path, rows: Sequence[tuple]) -> str:
    """Append ``rows`` as a new Parquet file to the ``documents`` table in ``data_dir``."""
    table_dir = data_dir / "documents.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = to_arrow_table(rows)
    for name in ("digest", "locator", "ids", *CONFLICTING_COLUMNS):
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    path = Path(data_dir, "documents.parquet")
    with duckdb.connect() as conn:
        documents = conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        )
        documents.select(*SCHEMA.names).create_view("documents")
        if (benchmark_path := path.with_name("benchmark.parquet")).exists():
            conn.read_parquet(str(benchmark_path)).create_view("benchmark")
        return pa.table(conn.sql(sql))


def read_document_rows(data_dir: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names)
            .to_pydict()
            .values()
        )
    )


def brute_force_components(
    items: Iterable[Hashable], is_linked: Callable[..., bool]
) -> dict[Hashable, frozenset]:
    """Map each item to its connected component by testing all pairs."""
    components = {item: frozenset([item]) for item in items}
    for left, right in combinations(list(components), 2):
        if right not in components[left] and is_linked(left, right):
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components
