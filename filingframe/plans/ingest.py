"""Ingest jobs: the index, landed documents, extraction and the checks around them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingframe.catalog import OFFICER_COLUMNS, Catalog
from filingframe.operators import extract
from filingframe.operators.partitioning import spread
from filingframe.session import shared_dir
from filingframe.sources import documents, index, tables

STATUS_OK = "ok"
STATUS_MISSING = "missing"


def _catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog.from_dataframe(tables.field_catalog(spark, data_dir))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.scan_index(tables.index_chunks(spark, data_dir))


def index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every landed index piece, with its year and position."""
    return records(spark, data_dir)


INDEX_RECORDS_SQL = """
WITH b AS (
  SELECT index_year, first_pos,
         CASE WHEN json_type(body::JSON) = 'ARRAY' THEN body::JSON
              ELSE json_extract(body::JSON, '$."' || json_keys(body::JSON)[1] || '"') END AS arr
  FROM index_chunks
), e AS (
  SELECT index_year, first_pos, unnest(range(json_array_length(arr)::BIGINT)) AS i, arr FROM b
)
SELECT index_year::INTEGER AS index_year, (first_pos + i)::BIGINT AS index_pos,
       json_extract_string(arr, '$[' || i || '].EIN') AS ein,
       json_extract_string(arr, '$[' || i || '].TaxPeriod') AS tax_period,
       json_extract_string(arr, '$[' || i || '].DLN') AS dln,
       json_extract_string(arr, '$[' || i || '].FormType') AS form_type,
       json_extract_string(arr, '$[' || i || '].URL') AS url,
       json_extract_string(arr, '$[' || i || '].OrganizationName') AS organization_name,
       json_extract_string(arr, '$[' || i || '].SubmittedOn') AS submitted_on,
       json_extract_string(arr, '$[' || i || '].ObjectId') AS object_id
FROM e
"""
INDEX_SCAN_SQL = INDEX_RECORDS_SQL


def full_form_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.full_forms(records(spark, data_dir))


def index_form_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-form records only."""
    return full_form_records(spark, data_dir)


INDEX_FORM_FILTER_SQL = f"SELECT * FROM ({INDEX_RECORDS_SQL}) WHERE form_type = '990'"


def index_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index years in order with their record counts, all forms and full forms."""
    return index.year_counts(tables.index_chunks(spark, data_dir))


INDEX_YEAR_COUNTS_SQL = f"""
WITH r AS ({INDEX_RECORDS_SQL}),
c AS (SELECT index_year, count(*) AS records, count(*) FILTER (WHERE form_type = '990') AS full_forms FROM r GROUP BY index_year)
SELECT y.index_year::INTEGER AS index_year, coalesce(c.records, 0)::BIGINT AS records, coalesce(c.full_forms, 0)::BIGINT AS full_forms
FROM (SELECT DISTINCT index_year FROM index_chunks) y LEFT JOIN c ON c.index_year = y.index_year ORDER BY y.index_year
"""


def attach_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each full-form record with its landed document, or null and found = false."""
    recs = full_form_records(spark, data_dir).select("index_year", "index_pos", "ein", "url")
    out = documents.attach(recs, tables.filing_docs(spark, data_dir))
    return out.select("index_year", "index_pos", "ein", "url", "xml", "found")


ATTACH_DOCUMENTS_SQL = f"""
WITH r AS (SELECT * FROM ({INDEX_RECORDS_SQL}) WHERE form_type = '990'),
d AS (SELECT url, any_value(xml) AS xml FROM filing_docs GROUP BY url)
SELECT r.index_year, r.index_pos, r.ein, r.url, d.xml, d.xml IS NOT NULL AS found
FROM r LEFT JOIN d ON r.url = d.url
"""


def parsed_documents(spark: SparkSession, data_dir: str, cat: Catalog | None = None) -> DataFrame:
    """One row per distinct document URL with its version and raw field texts.

    Documents are parsed before de-duplication, so the shuffle carries the short extracted
    texts rather than the XML.
    """
    return parsed(tables.filing_docs(spark, data_dir), cat or _catalog(spark, data_dir))


def parsed(docs: DataFrame, cat: Catalog) -> DataFrame:
    """One row per distinct URL of ``docs`` with its version and raw field texts."""
    return extract.parse_documents(docs, cat).dropDuplicates(["url"])


def schema_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's schema version and the layout it selects."""
    cat = _catalog(spark, data_dir)
    full = extract.xml_schema(cat)
    schema = T.StructType([full[extract.VERSION_ATTR], full[extract.CORRUPT]])
    docs = spread(tables.filing_docs(spark, data_dir).select("url", "xml"), "url")
    parsed = docs.select("url", F.from_xml("xml", schema, extract.XML_OPTIONS).alias("doc"))
    doc = F.col("doc")
    vtext = F.when(doc.isNotNull() & doc[extract.CORRUPT].isNull(), doc[extract.VERSION_ATTR])
    versions = parsed.select("url", vtext.alias("version_text")).dropDuplicates(["url"])
    year = extract.version_year(F.col("version_text"))
    return versions.select("url", "version_text", year.alias("version_year"), extract.layout_of(year).alias("layout"))


def top_officer_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest officer pays of each readable, versioned document."""
    docs = parsed_documents(spark, data_dir)
    ok = (docs.where(F.col("readable") & F.col("version_year").isNotNull())
          .where(~extract.bad_pay()))
    pays = extract.top_pays(F.col("raw_pay"))
    return ok.select("url", F.size("raw_pay").cast("bigint").alias("n_officers"),
                     *[p.alias(c) for p, c in zip(pays, OFFICER_COLUMNS)])


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matched field of every readable, versioned document, cast by its catalog type."""
    cat = _catalog(spark, data_dir)
    docs = parsed_documents(spark, data_dir, cat).where(F.col("readable") & F.col("version_year").isNotNull())
    cells = F.array(*[F.struct(F.lit(f.key).alias("key"), F.lit(f.data_type).alias("data_type"),
                               F.col(extract.raw_column(f.key)).alias("raw")) for f in cat.scalar_fields])
    long = docs.select("url", F.inline(cells)).where(F.col("raw").isNotNull())
    dt, raw = F.col("data_type"), F.col("raw")
    int_val = F.when(raw.rlike(extract.INT_PATTERN), (raw).try_cast("bigint"))
    float_val = F.when(raw.rlike(extract.FLOAT_PATTERN), (raw).try_cast("double"))
    bool_val = F.when(raw.isin(*extract.TRUE_TEXTS), 1).otherwise(0).cast("bigint")
    return long.select(
        "url", "key", "data_type", "raw",
        F.when(dt == "int", int_val.isNotNull()).when(dt == "float", float_val.isNotNull()).otherwise(True).alias("ok"),
        F.when(dt == "int", int_val).when(dt == "bool", bool_val).alias("int_value"),
        F.when(dt == "float", float_val).alias("float_value"),
        F.when(dt == "str", raw).alias("text_value"))


def _versioned(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("readable") & F.col("version_year").isNotNull())


def verify_identity(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Document EIN against the EIN of the index record pointing to it, as strings."""
    cat = _catalog(spark, data_dir)
    docs = _versioned(parsed_documents(spark, data_dir, cat)).select("url", extract.doc_ein(cat).alias("doc_ein"))
    recs = full_form_records(spark, data_dir).where(F.col("url").isNotNull())
    out = (recs.join(docs, "url", "inner")
           .select("index_year", "index_pos", "url", F.col("ein").alias("index_ein"), "doc_ein",
                   F.coalesce(F.col("ein") == F.col("doc_ein"), F.lit(False)).alias("matches")))
    if strict:
        out = out.where(F.when(F.col("matches"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("EIN mismatch for "), F.col("url")))))
    return out


def accepted_documents(spark: SparkSession, data_dir: str, cat: Catalog) -> DataFrame:
    """Documents extraction accepts: readable, versioned and with well-formed numbers."""
    return accepted(parsed_documents(spark, data_dir, cat), cat)


def accepted(docs: DataFrame, cat: Catalog) -> DataFrame:
    return _versioned(docs).where(~extract.has_bad_number(cat))


def verify_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax year of each accepted document against its record's fiscal period."""
    return tax_periods(accepted_documents(spark, data_dir, _catalog(spark, data_dir)), full_form_records(spark, data_dir))


def period_year(period: Column) -> Column:
    """The year in which a fiscal period (YYYYMM of its end) began; null for other texts."""
    year = F.substring(period, 1, 4).cast("int") - F.when(F.substring(period, 5, 2).cast("int") < 12, 1).otherwise(0)
    return F.when(period.rlike(r"^[0-9]{6}$"), year).cast("int")


def tax_periods(accepted: DataFrame, recs: DataFrame) -> DataFrame:
    """Tax year of each accepted document and the one its record's fiscal period gives."""
    docs = accepted.select(
        "url", extract.typed_value(F.col(extract.raw_column("tax_year")), "int").try_cast("int").alias("tax_year"))
    recs = recs.where(F.col("url").isNotNull())
    out = recs.join(docs, "url", "inner").select("index_year", "index_pos", "tax_period", "tax_year",
                                                period_year(F.col("tax_period")).alias("period_year"))
    ok = F.coalesce((F.col("tax_year") == F.col("period_year")) | (F.col("tax_year") == F.col("period_year") + 1),
                    F.lit(False))
    return out.withColumn("ok", ok)


def reconcile_counts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stored rows against full-form index records for every index year."""
    return compare_counts(tables.index_chunks(spark, data_dir), tables.filings(spark, data_dir), strict)


def compare_counts(chunks: DataFrame, filings: DataFrame, strict: bool = False) -> DataFrame:
    """Rows of a filing table against the full-form records of the index, by index year."""
    chunk_years = chunks.select(F.col("index_year").cast("int").alias("index_year")).distinct()
    idx = index.full_forms(index.scan_index(chunks)).groupBy("index_year").agg(F.count(F.lit(1)).alias("index_records"))
    idx = chunk_years.join(idx, "index_year", "left")
    stored = filings.groupBy("index_year").agg(F.count(F.lit(1)).alias("stored_rows"))
    # every side has one row per index year
    out = (idx.join(stored, "index_year", "full")
           .select("index_year",
                   F.coalesce("index_records", F.lit(0)).cast("bigint").alias("index_records"),
                   F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows")))
    out = out.withColumn("difference", F.col("stored_rows") - F.col("index_records"))
    out = out.withColumn("ok", F.col("difference") == 0)
    if strict:
        out = out.where(F.when(F.col("ok"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("row counts differ for index year "), F.col("index_year").cast("string")))))
    return out


RECONCILE_COUNTS_SQL = f"""
WITH i0 AS (SELECT index_year, count(*) AS n FROM ({INDEX_RECORDS_SQL}) WHERE form_type = '990' GROUP BY index_year),
i AS (SELECT y.index_year, coalesce(i0.n, 0) AS n FROM (SELECT DISTINCT index_year FROM index_chunks) y LEFT JOIN i0 ON i0.index_year = y.index_year),
s AS (SELECT index_year, count(*) AS n FROM filings GROUP BY index_year)
SELECT coalesce(i.index_year, s.index_year) AS index_year, coalesce(i.n, 0)::BIGINT AS index_records,
       coalesce(s.n, 0)::BIGINT AS stored_rows, (coalesce(s.n, 0) - coalesce(i.n, 0))::BIGINT AS difference,
       coalesce(s.n, 0) = coalesce(i.n, 0) AS ok
FROM i FULL JOIN s ON i.index_year = s.index_year
"""


def quarantine(docs: DataFrame, recs: DataFrame, cat: Catalog) -> DataFrame:
    """Documents that cannot give a filing row, with the first reason that applies.

    Each parsed document meets the distinct (url, ein) pairs of the full-form records in one
    left join on the URL; the regrouping by URL reuses the join's partitioning, so the
    documents are parsed and shuffled once.
    """
    pairs = recs.where(F.col("url").isNotNull()).select("url", F.col("ein").alias("__rec_ein"), F.lit(1).alias("__record")).distinct()
    checked = docs.select("url", "readable", "version_year", extract.has_bad_number(cat).alias("__bad"),
                          extract.doc_ein(cat).alias("__doc_ein"))
    joined = checked.join(pairs, "url", "left")
    per_doc = joined.groupBy("url").agg(
        F.first("readable").alias("readable"), F.first("version_year").alias("version_year"),
        F.first("__bad").alias("__bad"),
        F.count("__record").alias("__listed"),
        F.max(F.coalesce(F.col("__rec_ein") == F.col("__doc_ein"), F.lit(False))).alias("__ein_ok"))
    reason = (F.when(~F.col("readable"), "unreadable")
              .when(F.col("version_year").isNull(), "no_version")
              .when(F.col("__bad"), "bad_number")
              .when(F.col("__listed") == 0, "unlisted")
              .when(~F.col("__ein_ok"), "ein_mismatch"))
    return per_doc.select("url", reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_bad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed documents that cannot give a filing row, and why."""
    cat = _catalog(spark, data_dir)
    return quarantine(parsed_documents(spark, data_dir, cat), full_form_records(spark, data_dir), cat)


def typed_filings(pairs: DataFrame, cat: Catalog, absent_as_zero: bool = True) -> DataFrame:
    """Typed filing rows from index records joined to parsed documents.

    ``pairs`` holds the record columns (index_year, index_pos, ein) and the parsed document
    columns (null when no document was found). A record whose document is missing or
    rejected becomes an all-zero placeholder with EIN '0', so counts still match the index;
    ``status`` says which: 'ok', 'missing', or the rejection reason. An element absent from
    an accepted document gives 0 (or '0'), the same as a reported zero; with
    ``absent_as_zero=False`` it gives null instead, so the two can be told apart.
    """
    found = F.col("readable").isNotNull()
    status = (F.when(~found, F.lit(STATUS_MISSING))
              .when(~F.col("readable"), "unreadable")
              .when(F.col("version_year").isNull(), "no_version")
              .when(extract.has_bad_number(cat), "bad_number")
              .when(~F.coalesce(F.col("ein") == extract.doc_ein(cat), F.lit(False)), "ein_mismatch")
              .otherwise(F.lit(STATUS_OK)))
    staged = pairs.withColumn("status", status)
    good = F.col("status") == STATUS_OK
    cols = []
    for f in cat.scalar_fields:
        value = extract.typed_value(F.col(extract.raw_column(f.key)), f.data_type, absent_as_zero)
        zero = {"int": F.lit(0).cast("bigint"), "float": F.lit(0.0), "bool": F.lit(0), "str": F.lit("0")}[f.data_type]
        col = F.when(good, value).otherwise(zero)
        if f.key == "tax_year":
            col = col.try_cast("int")
        cols.append(col.alias(f.key))
    pays = extract.top_pays(F.coalesce(F.col("raw_pay"), F.array()))
    cols += [F.when(good, p).otherwise(F.lit(0).cast("bigint")).alias(c) for p, c in zip(pays, OFFICER_COLUMNS)]
    return staged.select(*cols, "index_year", "index_pos", "status")


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed filing row of every distinct landed document that extraction accepts
    (readable, versioned, numbers well-formed), keyed by its URL."""
    cat = _catalog(spark, data_dir)
    return typed_documents(parsed_documents(spark, data_dir, cat), cat)


def typed_documents(docs: DataFrame, cat: Catalog) -> DataFrame:
    """The typed filing row of each parsed document that extraction accepts."""
    cols = []
    for f in cat.scalar_fields:
        value = extract.typed_value(F.col(extract.raw_column(f.key)), f.data_type)
        cols.append((value.try_cast("int") if f.key == "tax_year" else value).alias(f.key))
    pays = extract.top_pays(F.col("raw_pay"))
    return accepted(docs, cat).select("url", "version_year", *cols, *[p.alias(c) for p, c in zip(pays, OFFICER_COLUMNS)])


def new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-form index records that the stored filing table does not hold yet."""
    stored = tables.filings(spark, data_dir).select("index_year", "index_pos")
    return full_form_records(spark, data_dir).join(stored, ["index_year", "index_pos"], "left_anti")


def _typed_rows_for(spark: SparkSession, data_dir: str, recs: DataFrame, cat: Catalog) -> DataFrame:
    """Typed rows of the given records; only documents that a record needs are parsed."""
    recs = recs.select("index_year", "index_pos", "ein", "url")
    return typed_records(documents.attach(recs, documents.needed(tables.filing_docs(spark, data_dir), recs)), cat)


def typed_records(attached: DataFrame, cat: Catalog) -> DataFrame:
    """Typed rows of records that have their document in ``xml``, where one was ``found``."""
    pairs = extract.parse_documents(attached, cat, keep=("index_year", "index_pos", "ein", "found"))
    return typed_filings(pairs.withColumn("readable", F.when(F.col("found"), F.col("readable"))), cat)


def append_new_filings(spark: SparkSession, data_dir: str, table_path: str, status_path: str | None = None) -> int:
    """Append typed rows for the full-form index records that the filing table at
    ``table_path`` does not hold yet, partitioned by index year; returns the rows added.

    The anti join on the load position makes the job idempotent: a rerun, or a retry after a
    failure, finds nothing left to add for the records already written. The status of each
    record goes to ``status_path``, if given, and never into the filing table.
    """
    cat = _catalog(spark, data_dir)
    recs = full_form_records(spark, data_dir)
    if tables.exists(spark, table_path):
        stored = spark.read.parquet(table_path).select("index_year", "index_pos")
        recs = recs.join(stored, ["index_year", "index_pos"], "left_anti")
    rows = _typed_rows_for(spark, data_dir, recs, cat)
    staged_path = f"{shared_dir(spark)}/filingframe/append_new_filings/{uuid.uuid4().hex}"
    rows.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    added = staged.count()
    if added:
        if status_path:
            staged.select("index_year", "index_pos", "status").write.mode("append").parquet(status_path)
        staged.drop("status").write.mode("append").partitionBy("index_year").parquet(table_path)
    return added


def ingest_new_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed filing rows for every full-form index record not yet stored.

    Appending the result to the filing table and running the job again adds nothing, since
    the anti join on the load position then finds no new record.
    """
    cat = _catalog(spark, data_dir)
    return _typed_rows_for(spark, data_dir, new_records(spark, data_dir), cat)
