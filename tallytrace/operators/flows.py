"""Trace vendor-to-vendor money flows by linking documents to later documents that share a ledger account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    when,
)

from tallytrace.config import DEFAULTS, Thresholds
from tallytrace.distributed.joins import bundle_rows, lookup_join, spread
from tallytrace.distributed.scratch import materialize
from tallytrace.functions.aggregates import money_sum
from tallytrace.functions.keys import block_start, bisect_right

_FLOW_KEY = ("source_file", "from_vendor", "to_vendor")
_ACCOUNT_BLOCK_KEY = ("source_file", "account", "block")


def vendor_flows(
    postings: DataFrame, lines: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return one row per run and ordered vendor pair whose documents share an account within the time window.

    ``n_links`` counts the document pairs, ``amount_sum`` sums the totals of the distinct later
    documents, and ``flows_back`` indicates whether the run also contains the reverse flow.
    """
    links = (
        _match_by_account(
            materialize(_build_cells(postings, lines)), limits.window_seconds
        )
        .groupBy("source_file", "from_vendor", "later")
        .agg(
            F.sum("n_earlier").alias("n_earlier"),
            F.max("latest").alias("latest"),
            collect_set("account").alias("shared"),
        )
        .withColumn("to_vendor", col("later.vendor_id"))
    )
    is_first_account = col("place") == 0
    flows = materialize(
        links.select("*", posexplode("shared").alias("place", "account"))
        .groupBy(*_FLOW_KEY)
        .agg(
            F.sum(
                when(is_first_account, col("n_earlier") * col("later.n_documents"))
            ).alias("n_links"),
            sort_array(collect_set("account")).alias("accounts"),
            F.min(col("later.second") - col("latest")).alias("min_gap_seconds"),
            money_sum(when(is_first_account, col("later.amount"))).alias("amount_sum"),
        )
    )
    reverse_flows = flows.select(
        "source_file", "to_vendor", "from_vendor", lit(True)
    ).toDF(*_FLOW_KEY, "flows_back")
    return flows.join(reverse_flows, list(_FLOW_KEY), "left").fillna(
        {"flows_back": False}
    )


def _build_cells(postings: DataFrame, lines: DataFrame) -> DataFrame:
    """Group documents into cells by run, vendor, epoch second and account set.

    All documents in a cell have the same links. Accounts used by only one vendor in a run cannot
    link vendors, so they are excluded from the account sets.
    """
    eligible = postings.where((col("typed_edges") > 0) & col("second").isNotNull())
    account_postings = materialize(
        lines.select("doc_id", col("gl_account_id").alias("account")).join(
            eligible, "doc_id"
        )
    )
    account_usage = account_postings.groupBy("source_file", "account").agg(
        (F.min("vendor_id") < F.max("vendor_id")).alias("several")
    )
    return (
        lookup_join(
            account_postings,
            account_usage.where("several"),
            ["source_file", "account"],
            "left_semi",
        )
        .groupBy("source_file", "second", "vendor_id", "doc_id", "total_amount")
        .agg(sort_array(collect_set("account")).alias("accounts"))
        .groupBy("source_file", "second", "vendor_id", "accounts")
        .agg(count("*").alias("n_documents"), money_sum("total_amount").alias("amount"))
    )


def _match_by_account(cells: DataFrame, window_seconds: int) -> DataFrame:
    """Match each ``later`` cell to other vendors' time series on each shared ``account``.

    A series holds the cumulative document count for one vendor and account set over two time blocks. Two binary
    searches give the count within the window (``n_earlier``) and the most recent time (``latest``), avoiding a
    pairwise join of cells. To prevent double counting, documents count only under the lowest shared account ID.
    """
    bucketed_cells = cells.withColumn("account", explode("accounts")).withColumn(
        "block", block_start(col("second"), window_seconds)
    )
    series_key = [*_ACCOUNT_BLOCK_KEY, "vendor_id", "accounts"]
    series = (
        bucketed_cells.withColumn(
            "block", explode(array("block", col("block") + window_seconds))
        )
        .withColumn(
            "running",
            F.sum("n_documents").over(
                Window.partitionBy(*series_key).orderBy("second")
            ),
        )
        .groupBy(*series_key)
        .agg(
            *(
                sort_array(collect_list(name)).alias(f"{name}s")
                for name in ("second", "running")
            )
        )
    )
    bundles = bundle_rows(
        bucketed_cells,
        _ACCOUNT_BLOCK_KEY,
        ["second", "vendor_id", "accounts", "n_documents", "amount"],
    )
    time_bounds = {
        "start": col("later.second") - window_seconds - 1,
        "stop": col("later.second") - 1,
    }
    is_min_shared_account = (
        "account = array_min(array_intersect(accounts, later.accounts))"
    )
    return (
        spread(lookup_join(series, bundles, _ACCOUNT_BLOCK_KEY))
        .withColumn("later", explode("members"))
        .where("vendor_id != later.vendor_id")
        .withColumns(
            {
                name: bisect_right(col("seconds"), bound, 2 * window_seconds)
                for name, bound in time_bounds.items()
            }
        )
        .where("start < stop")
        .selectExpr(
            "source_file",
            "vendor_id AS from_vendor",
            "later",
            "account",
            f"if({is_min_shared_account}, runnings[stop - 1] - coalesce(get(runnings, start - 1), 0), 0) AS n_earlier",
            "seconds[stop - 1] AS latest",
        )
    )
