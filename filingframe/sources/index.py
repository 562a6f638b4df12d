"""The yearly filing index.

Index files land in pieces (``index_chunks``): each ``body`` is JSON, either an object with
one key ``Filings<year>`` holding a list of records, or a bare list. A record's position in
its year is the piece's ``first_pos`` plus its place in the list. Parsing is per row with
``from_json``; one piece holds a bounded number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FULL_FORM = "990"
RECORD_FIELDS = (
    ("EIN", "ein"), ("TaxPeriod", "tax_period"), ("DLN", "dln"), ("FormType", "form_type"),
    ("URL", "url"), ("OrganizationName", "organization_name"), ("SubmittedOn", "submitted_on"),
    ("ObjectId", "object_id"),
)
RECORD_SCHEMA = T.StructType([T.StructField(src, T.StringType()) for src, _ in RECORD_FIELDS])
ENVELOPE_PREFIX = "Filings"


def scan_index(chunks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per index record: (index_year, index_pos), the record's fields as given, and the ``keep`` columns.

    A piece that cannot be parsed fails the job with its file name.
    """
    body = F.col("body")
    as_list = F.from_json(body, T.ArrayType(RECORD_SCHEMA))
    as_object = F.from_json(body, T.MapType(T.StringType(), T.ArrayType(RECORD_SCHEMA)))
    envelope = F.filter(F.map_entries(as_object), lambda e: e["key"].startswith(ENVELOPE_PREFIX))
    records = F.when(body.rlike(r"^\s*\["), as_list).otherwise(F.get(envelope, 0)["value"])
    broken = F.raise_error(F.concat(F.lit("unreadable index piece "), F.col("file_name")))
    records = F.coalesce(records, broken)
    exploded = chunks.select("index_year", "first_pos", *keep, F.posexplode(records).alias("pos", "r"))
    return exploded.select(
        F.col("index_year").cast("int").alias("index_year"),
        (F.col("first_pos") + F.col("pos")).cast("bigint").alias("index_pos"),
        *[F.col("r")[src].alias(dst) for src, dst in RECORD_FIELDS], *keep)


def full_forms(records: DataFrame, form: str = FULL_FORM) -> DataFrame:
    """Records of the full form only; '990EZ' and '990PF' are dropped."""
    return records.where(F.col("form_type") == F.lit(form))


def year_counts(chunks: DataFrame, form: str = FULL_FORM) -> DataFrame:
    """Per index year with at least one landed piece: all records and full-form records, in
    year order. A year whose pieces hold no records counts 0."""
    counts = (scan_index(chunks).groupBy("index_year")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_if(F.col("form_type") == F.lit(form)).alias("full_forms")))
    years = chunks.select(F.col("index_year").cast("int").alias("index_year")).distinct()
    # both sides have one row per index year
    return (years.join(counts, "index_year", "left")
            .select("index_year", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("full_forms", F.lit(0)).cast("bigint").alias("full_forms"))
            .orderBy("index_year"))
