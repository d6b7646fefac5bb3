"""Queries over the raw line store: the length filter, parsing and rejects.

Each query takes a Spark session and a dataset folder.  The ``*_SQL``
constants state the same results in DuckDB SQL over the input tables
(registered as views under their table names); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.functions.records import COUNTERS, LINE_FIELDS, RECORD_FIELDS
from tagpulse.plans.tables import crawl_lines
from tagpulse.sources.crawl_lines import drop_short_lines as keep_long_lines
from tagpulse.sources.crawl_lines import parse_lines, split_parsed


def _sql_integer(f: str) -> str:
    return (
        f"CASE WHEN k_{f} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s_{f} AS BIGINT) "
        f"WHEN k_{f} = 'VARCHAR' AND regexp_full_match(s_{f}, '-?[0-9]+') "
        f"THEN TRY_CAST(s_{f} AS BIGINT) END"
    )


_FIELDS = ("av_num", "title", "tag", "time", *COUNTERS)

# Every line longer than ten characters, typed by the acceptance rules, with
# ok = true for an accepted line.  Shared by the SQL of all queries that read
# video records from the raw lines.
TYPED_LINES_SQL = (
    "typed_lines AS (\n"
    "  SELECT file_name, line_no, value,\n"
    "    d IS NOT NULL AND av_num IS NOT NULL AND title_ok AND tag_ok AND time_ok"
    + "".join(f" AND \"{c}\" IS NOT NULL" for c in COUNTERS)
    + " AS ok,\n    av_num, title, "
    + ", ".join(f'"{c}"' for c in COUNTERS)
    + ', "time", tag\n'
    "  FROM (\n"
    "    SELECT file_name, line_no, value, d,\n"
    f"      {_sql_integer('av_num')} AS av_num,\n"
    "      (k_title IS NULL OR k_title IN ('VARCHAR', 'NULL')) AS title_ok,\n"
    "      CASE WHEN k_title = 'VARCHAR' THEN s_title END AS title,\n"
    + "".join(
        f"      CASE WHEN k_{c} IS NULL OR k_{c} = 'NULL' THEN 0 ELSE {_sql_integer(c)} END AS \"{c}\",\n"
        for c in COUNTERS
    )
    + "      CASE WHEN k_time = 'VARCHAR' THEN s_time END AS \"time\",\n"
    "      coalesce(k_time = 'VARCHAR' AND length(s_time) >= 10, false) AS time_ok,\n"
    "      coalesce(k_tag = 'ARRAY' AND coalesce(list_bool_and(list_transform(\n"
    "        json_extract(d, '$.tag[*]'), lambda x: json_type(x) = 'VARCHAR')), true), false) AS tag_ok,\n"
    "      CASE WHEN k_tag = 'ARRAY' THEN json_extract_string(d, '$.tag[*]') END AS tag\n"
    "    FROM (\n"
    "      SELECT file_name, line_no, value, d,\n"
    + ",\n".join(
        f"        json_type(d, '$.{f}') AS k_{f}, json_extract_string(d, '$.{f}') AS s_{f}" for f in _FIELDS
    )
    + "\n      FROM (\n"
    "        SELECT file_name, line_no, value,\n"
    "          CASE WHEN json_valid(value) THEN\n"
    "            CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS d\n"
    "        FROM crawl_lines WHERE length(value) > 10\n"
    "      ) kept\n"
    "    ) raw_fields\n"
    "  ) typed\n"
    ")"
)

_RECORD_SELECT = ", ".join(f'"{c}"' for c in RECORD_FIELDS)

# Accepted video records of the raw lines, as a CTE named videos.
VIDEOS_CTE_SQL = (
    "WITH " + TYPED_LINES_SQL + ",\n"
    f"videos AS (SELECT {_RECORD_SELECT} FROM typed_lines WHERE ok)\n"
)

PARSE_CRAWL_LINES_SQL = VIDEOS_CTE_SQL + "SELECT * FROM videos"

REJECTED_CRAWL_LINES_SQL = (
    "WITH " + TYPED_LINES_SQL + "\nSELECT file_name, line_no, value FROM typed_lines WHERE NOT ok"
)

DROP_SHORT_LINES_SQL = "SELECT file_name, line_no, value FROM crawl_lines WHERE length(value) > 10"


def parse_crawl_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted raw line as a typed video record (repeated lines too)."""
    return split_parsed(parse_lines(crawl_lines(spark, root))).videos


def rejected_crawl_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines longer than ten characters that the parser rejects, unchanged."""
    return split_parsed(parse_lines(crawl_lines(spark, root))).rejects.select(*LINE_FIELDS)


def drop_short_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines longer than ten characters, unchanged."""
    return keep_long_lines(crawl_lines(spark, root))
