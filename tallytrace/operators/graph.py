"""Model the ledger as a graph of documents and the entities they reference, with one edge per line and entity."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    unix_seconds,
    when,
)

from tallytrace import schema
from tallytrace.distributed.scratch import materialize
from tallytrace.functions.aggregates import money_sum
from tallytrace.functions.keys import run_scoped_id, translate
from tallytrace.schema import (
    ACCOUNT,
    CLEAN_LABEL,
    DOCUMENT_COLUMNS,
    ENTITY_LABELS,
    MATERIAL,
    VENDOR,
)

DEGREE_COLUMNS = ("vendor_edges", "account_edges", "material_edges")

_ENTITY_COLUMNS = {
    VENDOR: "vendor_id",
    ACCOUNT: "gl_account_id",
    MATERIAL: "material_id",
}
_FIRST_VALUE_COLUMNS = (
    "doc_number",
    "transaction_type",
    "label",
    "source_file",
    "dataset_type",
)


@dataclass(frozen=True)
class PropertyGraph:
    """A graph in its storage format of node and edge tables.

    Attributes:
        nodes: ``node_label``, ``node_id``, ``name`` and additional properties for document nodes.
        edges: ``start_id`` (always a document), ``end_label``, ``end_id``, ``edge_type`` and properties.
    """

    nodes: DataFrame
    edges: DataFrame


@dataclass(frozen=True)
class DocumentGraph:
    """The graph data required by the detectors, with pre-aggregated edge counts.

    Attributes:
        documents: the document nodes with their ``DEGREE_COLUMNS`` and ``last_vendor``, the vendor
            of their last typed vendor edge.
        vendor_links: one row per document and vendor; see ``vendor_links``.
    """

    documents: DataFrame
    vendor_links: DataFrame

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        vendor_types: Mapping[str, str] = schema.VENDOR_EDGE_TYPES,
    ) -> "DocumentGraph":
        """Aggregate cleaned lines directly, without generating account and material edges."""
        vendor_edges = entity_edges(lines, [VENDOR], vendor_types)
        return cls(aggregate_documents(lines, vendor_types), vendor_links(vendor_edges))

    @classmethod
    def from_stored(cls, graph: PropertyGraph) -> "DocumentGraph":
        """Build a document graph by aggregating the edges of a stored graph."""
        label = col("end_label")
        edges = graph.edges.where(label.isin(*ENTITY_LABELS)).withColumnRenamed(
            "start_id", "doc_id"
        )
        typed_vendor = when((label == VENDOR) & _is_typed(), col("end_id"))
        degrees = edges.groupBy("doc_id").agg(
            count(typed_vendor).alias("vendor_edges"),
            count_if(label == ACCOUNT).alias("account_edges"),
            count_if(label == MATERIAL).alias("material_edges"),
            max_by(typed_vendor, when(typed_vendor.isNotNull(), col("row_id"))).alias(
                "last_vendor"
            ),
        )
        documents = (
            stored_documents(graph.nodes)
            .join(degrees, "doc_id", "left")
            .fillna(0, DEGREE_COLUMNS)
        )
        return cls(documents, vendor_links(edges.where(label == VENDOR)))


def aggregate_documents(
    lines: DataFrame, vendor_types: Mapping[str, str] = schema.VENDOR_EDGE_TYPES
) -> DataFrame:
    """Aggregate cleaned lines into one row per document, including its degrees and last typed vendor."""
    return finalize_aggregates(
        merge_partial_aggregates(to_partial_aggregates(lines, vendor_types))
    )


def to_partial_aggregates(
    lines: DataFrame, vendor_types: Mapping[str, str] = schema.VENDOR_EDGE_TYPES
) -> DataFrame:
    """Convert each line to a partial aggregate for its document. Totals ignore the debit/credit indicator.

    First and last values carry their ``row_id``, so partial aggregates can be merged in any order:
    map-side, reducing a large document to one row per partition, or incrementally across batches.
    """
    typed_vendor = when(col("transaction_type").isin(*vendor_types), col("vendor_id"))
    count_cols = {
        "line_count": col("line_position"),
        "vendor_edges": typed_vendor,
        "account_edges": col("gl_account_id"),
        "material_edges": col("material_id"),
    }
    first_last_cols = {name: col(name) for name in _FIRST_VALUE_COLUMNS}
    first_last_cols |= {
        "label": when(col("is_fraud") == 1, col("label")),
        "last_vendor": typed_vendor,
    }
    return lines.select(
        "doc_id",
        col("amount").alias("total_amount"),
        col("datetime").alias("timestamp"),
        "is_fraud",
        *(
            value.isNotNull().cast("bigint").alias(name)
            for name, value in count_cols.items()
        ),
        *(_with_row_id(value).alias(name) for name, value in first_last_cols.items()),
    )


def merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per document."""
    agg_fns = {"timestamp": F.min, "is_fraud": F.max, "last_vendor": F.max}
    agg_fns |= dict.fromkeys(("line_count", *DEGREE_COLUMNS), F.sum) | dict.fromkeys(
        _FIRST_VALUE_COLUMNS, F.min
    )
    return partials_df.groupBy("doc_id").agg(
        money_sum("total_amount").alias("total_amount"),
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()),
    )


def finalize_aggregates(merged_df: DataFrame) -> DataFrame:
    """Convert merged partial aggregates to document rows."""
    values = {
        name: col(f"{name}.value") for name in (*_FIRST_VALUE_COLUMNS, "last_vendor")
    }
    values["label"] = coalesce(values["label"], lit(CLEAN_LABEL))
    return merged_df.withColumns(values).select(
        *DOCUMENT_COLUMNS, *DEGREE_COLUMNS, "last_vendor"
    )


def document_nodes(lines: DataFrame) -> DataFrame:
    """Build one node per document with its total, earliest timestamp, first type and first fraud label."""
    return aggregate_documents(lines).select(*DOCUMENT_COLUMNS)


def stored_documents(nodes: DataFrame) -> DataFrame:
    """Select the document nodes of a ``PropertyGraph``, using the ``document_nodes`` schema."""
    documents = nodes.where(col("node_label") == schema.DOCUMENT)
    return documents.withColumnsRenamed(
        {"node_id": "doc_id", "name": "doc_number"}
    ).select(*DOCUMENT_COLUMNS)


def entity_nodes(lines: DataFrame, labels: Sequence[str] = ENTITY_LABELS) -> DataFrame:
    """Build one node per vendor, account and material referenced by the lines."""
    return (
        _explode_entities(lines, labels)
        .groupBy(col("end_label").alias("node_label"), col("end_id").alias("node_id"))
        .agg(min_by("entity", "row_id").alias("name"))
    )


def entity_edges(
    lines: DataFrame,
    labels: Sequence[str] = ENTITY_LABELS,
    vendor_types: Mapping[str, str] = schema.VENDOR_EDGE_TYPES,
) -> DataFrame:
    """Build an edge from each line's document to every entity on the line, typed by transaction type."""
    label = col("end_label")
    transaction_type = col("transaction_type")
    edge_type = (
        when(
            label == VENDOR,
            translate(transaction_type, vendor_types, schema.UNTYPED_VENDOR_EDGE),
        )
        .when(
            label == MATERIAL,
            translate(
                transaction_type,
                schema.MATERIAL_EDGE_TYPES,
                schema.UNTYPED_MATERIAL_EDGE,
            ),
        )
        .otherwise(schema.ACCOUNT_EDGE)
    )
    return _explode_entities(lines, labels).select(
        "row_id",
        "end_label",
        "doc_id",
        "end_id",
        edge_type.alias("edge_type"),
        "amount",
        "debit_credit",
        when(label != MATERIAL, col("posting_key")).alias("posting_key"),
        col("datetime").alias("timestamp"),
        "label",
        when(label == VENDOR, col("is_fraud")).alias("is_fraud"),
    )


def vendor_links(vendor_edges: DataFrame) -> DataFrame:
    """Aggregate parallel vendor edges into one row per document and vendor.

    ``typed_edges`` counts the edges used to detect circular payments, ``lapping_edges`` counts those used
    to detect lapping, and ``amount_sum`` sums the amounts of all edges.
    """
    return vendor_edges.groupBy("doc_id", col("end_id").alias("vendor_id")).agg(
        count_if(_is_typed()).alias("typed_edges"),
        count_if(col("edge_type").isin(*schema.LAPPING_EDGE_TYPES)).alias(
            "lapping_edges"
        ),
        money_sum("amount").alias("amount_sum"),
    )


def vendor_postings(graph: DocumentGraph) -> DataFrame:
    """Enrich vendor links with the document's run, total, fraud flag and epoch timestamp (``second``).

    The result is materialized because it is the input to every vendor detector and is read multiple times.
    """
    documents = graph.documents.select(
        "doc_id",
        "source_file",
        unix_seconds("timestamp").alias("second"),
        "total_amount",
        "is_fraud",
    )
    return materialize(graph.vendor_links.join(documents, "doc_id"))


def _explode_entities(lines: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Explode each line into one row per referenced entity. Only vendor IDs are shared across runs."""
    entity_structs = (
        struct(lit(x).alias("end_label"), col(_ENTITY_COLUMNS[x]).alias("entity"))
        for x in labels
    )
    entity = col("entity")
    return (
        lines.where(coalesce(*(_ENTITY_COLUMNS[label] for label in labels)).isNotNull())
        .select("*", inline(array(*entity_structs)))
        .where(entity.isNotNull())
        .withColumn(
            "end_id",
            when(col("end_label") == VENDOR, entity).otherwise(run_scoped_id(entity)),
        )
    )


def _with_row_id(value: Column) -> Column:
    return when(value.isNotNull(), struct("row_id", value.alias("value")))


def _is_typed() -> Column:
    return col("edge_type") != schema.UNTYPED_VENDOR_EDGE
