"""GEXF 1.2 export of a (bounded) tag subgraph.

The document is assembled as ordered lines: header, one ``<node>`` per tag,
one ``<edge>`` per directed edge labelled with its summed views, footer.
Labels are XML-escaped, so tags such as ``r&b`` or ``<3`` stay well formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GEXF_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
    '  <graph mode="static" defaultedgetype="directed">',
    "    <nodes>",
)
GEXF_MIDDLE = ("    </nodes>", "    <edges>")
GEXF_FOOTER = ("    </edges>", "  </graph>", "</gexf>")


def xml_escape(col: Column) -> Column:
    """Escape text for an XML attribute value."""
    out = F.regexp_replace(col, "&", "&amp;")
    out = F.regexp_replace(out, "<", "&lt;")
    out = F.regexp_replace(out, ">", "&gt;")
    out = F.regexp_replace(out, '"', "&quot;")
    return F.regexp_replace(out, "'", "&apos;")


def _fixed(spark, section: int, lines) -> DataFrame:
    return spark.createDataFrame(
        [(section, i, line) for i, line in enumerate(lines)], "section int, key long, line string"
    ).select("section", F.col("key").cast("string").alias("key"), "line")


def gexf_lines(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(section, key, line)``: the GEXF document as sortable lines.

    ``nodes`` has ``(id, tag)``; ``edges`` has ``(source, target, view)`` with
    vertex ids.  Sorting by section then key gives the document order.
    """
    spark = nodes.sparkSession
    node_lines = nodes.select(
        F.lit(1).alias("section"),
        F.lpad(F.col("id").cast("string"), 20, "0").alias("key"),
        F.concat(
            F.lit('      <node id="'), F.col("id").cast("string"), F.lit('" label="'), xml_escape(F.col("tag")), F.lit('" />')
        ).alias("line"),
    )
    edge_lines = edges.select(
        F.lit(3).alias("section"),
        F.concat(F.lpad(F.col("source").cast("string"), 20, "0"), F.lpad(F.col("target").cast("string"), 20, "0")).alias("key"),
        F.concat(
            F.lit('      <edge id="'),
            F.col("source").cast("string"),
            F.lit("-"),
            F.col("target").cast("string"),
            F.lit('" source="'),
            F.col("source").cast("string"),
            F.lit('" target="'),
            F.col("target").cast("string"),
            F.lit('" label="'),
            F.col("view").cast("string"),
            F.lit('" />'),
        ).alias("line"),
    )
    return (
        _fixed(spark, 0, GEXF_HEADER)
        .unionByName(node_lines)
        .unionByName(_fixed(spark, 2, GEXF_MIDDLE))
        .unionByName(edge_lines)
        .unionByName(_fixed(spark, 4, GEXF_FOOTER))
    )


def gexf_document(lines: DataFrame) -> DataFrame:
    """One row ``(document)``: the lines joined in order.  Meant for bounded
    subgraphs such as the core subgraph."""
    packed = F.sort_array(F.collect_list(F.struct("section", "key", "line")))
    return lines.agg(F.array_join(F.transform(packed, lambda s: s["line"]), "\n").alias("document"))


def write_gexf(lines: DataFrame, path: str) -> None:
    """Write the document as one text file under ``path`` (one part file)."""
    (
        lines.repartition(1)
        .sortWithinPartitions("section", "key")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )
