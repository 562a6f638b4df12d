"""Jobs that mend the link between documents, index records and stored filings.

``recover_rejected_filings`` finds the record of a document whose EIN was mistyped, or whose record
lacks its URL. ``recheck_stored_filings`` compares stored rows with documents that landed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.catalog import Catalog
from filingframe.plans import ingest
from filingframe.plans.panel import catalog
from filingframe.session import run_folder, stage
from filingframe.sources import documents, tables

EIN_DIGITS = 9
NAME_EDITS = 2
RECOVERABLE = ("ein_mismatch", "unlisted")
POSITION = ["index_year", "index_pos"]


def padded_ein(ein: Column) -> Column:
    """The EIN with leading zeros restored; longer texts stay as they are."""
    return F.when(F.length(ein) < EIN_DIGITS, F.lpad(ein, EIN_DIGITS, "0")).otherwise(ein)


def typing_keys(ein: Column, typed: bool) -> Column:
    """Keys that two EINs share exactly when one may be a mistyping of the other.

    That is: equal, reversed, one digit changed, or two neighbouring digits swapped. An EIN's own keys
    are itself and its forms with one place blotted out; what was ``typed`` also has its reverse and swaps.
    """
    places = range(1, EIN_DIGITS + 1)
    part = lambda first, length: F.substring(ein, first, length)
    keys = [ein, *[F.when(F.length(ein) >= i, F.concat(part(1, i - 1), F.lit("?"), part(i + 1, 1 << 20))) for i in places]]
    if typed:
        swaps = [F.concat(part(1, i - 1), part(i + 1, 1), part(i, 1), part(i + 2, 1 << 20)) for i in places[:-1]]
        keys += [F.reverse(ein), *swaps]
    return F.array_distinct(F.array_compact(F.array(*keys)))


def plain_name(name: Column) -> Column:
    """Letters and digits of a name, without regard to case."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")


def match_records(docs: DataFrame, recs: DataFrame) -> DataFrame:
    """``url`` with the ``ein``, ``index_year`` and ``index_pos`` of the first record that fits its document.

    ``docs`` has ``url``, ``doc_ein``, ``organization_name`` and ``tax_year``. A document meets the
    records with its URL, and those without any URL that share a typing key with it, so only likely pairs are compared.
    """
    typed = docs.where("doc_ein is not null").withColumn("keys", typing_keys(padded_ein(F.col("doc_ein")), True)).withColumn(
        "name", plain_name(F.col("organization_name"))).select("url", "keys", "name", "tax_year")
    listed = recs.select(*POSITION, "ein", F.col("url").alias("record_url"), typing_keys(F.col("ein"), False).alias("record_keys"),
                         plain_name(F.col("organization_name")).alias("record_name"),
                         ingest.period_year(F.col("tax_period")).alias("period_year"))
    same_url = typed.join(listed, F.col("url") == F.col("record_url")).where(F.arrays_overlap("keys", "record_keys"))
    without = listed.where("record_url is null").withColumn("key", F.explode("record_keys"))
    likely = typed.withColumn("key", F.explode("keys")).join(without, "key").drop("key")
    edits = F.levenshtein("name", "record_name", NAME_EDITS)
    fits = edits.between(0, NAME_EDITS) & (F.col("tax_year") - F.col("period_year")).isin(0, 1)
    first = F.min(F.struct(*POSITION, "ein"))
    return (same_url.unionByName(likely).where(fits).groupBy("url").agg(first.alias("first"))
            .select("url", "first.ein", "first.index_year", "first.index_pos"))


def recover(docs: DataFrame, recs: DataFrame, cat: Catalog) -> tuple[DataFrame, DataFrame]:
    """The rejected documents with their record, and the filing rows of those that have one."""
    rejected = ingest.quarantine(docs, recs, cat).where(F.col("reason").isin(*RECOVERABLE))
    rows = ingest.typed_documents(docs, cat).join(rejected, "url").withColumnRenamed("ein", "doc_ein")
    found = match_records(rows, recs)
    report = rows.select("url", "reason", "doc_ein").join(found, "url", "left")
    return report, rows.join(found, "url").select(*cat.filing_columns(), *POSITION)


def recover_rejected_filings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rejected documents with the index record that they belong to, or null.

    The filing rows of those that have one are written to ``filings`` in ``folder``, under the record's EIN.
    """
    folder, cat = folder or run_folder(spark, "recover_rejected_filings"), catalog(spark, data_dir)
    docs = stage(ingest.parsed_documents(spark, data_dir, cat), f"{folder}/documents")
    recs = stage(ingest.full_form_records(spark, data_dir), f"{folder}/records")
    report, rows = recover(docs, recs, cat)
    report = stage(report.select("url", "reason", "doc_ein", "ein", *POSITION), f"{folder}/report")
    rows.write.parquet(f"{folder}/filings")
    return report


def differences(stored: DataFrame, documents_: DataFrame, cat: Catalog) -> DataFrame:
    """One row for each column in which a stored filing differs from its document.

    Both have ``index_year`` and ``index_pos``. Texts are compared without the white space around them.
    """
    columns = cat.filing_columns()
    texts = {f.key for f in cat.scalar_fields if f.data_type == "str"}
    joined = stored.select(*POSITION, F.struct(*columns).alias("s")).join(
        documents_.select(*POSITION, F.struct(*columns).alias("d")), POSITION)
    none = {"text": F.lit(None).cast("string"), "number": F.lit(None).cast("double")}

    def compared(key: str) -> Column:
        stored_value, read = F.col(f"s.{key}"), F.col(f"d.{key}")
        if key in texts:
            stored_value, read = (F.regexp_replace(v, r"^\s+|\s+$", "") for v in (stored_value, read))
            shown = stored_value, read, none["number"], none["number"]
        else:
            shown = none["text"], none["text"], stored_value.cast("double"), read.cast("double")
        names = ("stored_text", "document_text", "stored_number", "document_number")
        return F.when(~stored_value.eqNullSafe(read), F.struct(F.lit(key).alias("field"), *[c.alias(n) for c, n in zip(shown, names)]))

    return joined.select(*POSITION, F.inline(F.array_compact(F.array(*map(compared, columns)))))


def recheck_stored_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of stored filings that differ from their documents, where these have landed again."""
    cat = catalog(spark, data_dir)
    stored = tables.filings(spark, data_dir).dropDuplicates(POSITION)
    recs = ingest.full_form_records(spark, data_dir).where("url is not null").select(*POSITION, "url")
    recs = recs.join(stored.select(*POSITION), POSITION, "left_semi")
    docs = ingest.parsed(documents.needed(tables.filing_docs(spark, data_dir), recs), cat)
    return differences(stored, ingest.typed_documents(docs, cat).join(recs, "url"), cat)
