"""Filings from two streams: index records and XML documents, paired as they land.

Neither side waits for the other. A record stays in the join's state until its document comes, and
a document until its record does, for at most ``window`` in event time. Documents are parsed before
they enter the state, which therefore holds short field texts and no XML. Pairs go to the filing table
at once; a pair that is formed again, after a restart or a second landing, is not stored twice.

``settle`` closes the books after a run. Records whose document came outside the window are paired
from storage, and those without any document get placeholder rows. So the result is that of one batch
load over everything that has landed, whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from filingframe.catalog import Catalog
from filingframe.operators import extract
from filingframe.plans import ingest
from filingframe.sources import documents, index, tables
from filingframe.streaming.ingest import DOCUMENT_SCHEMA, append_new

POSITION = ["index_year", "index_pos"]
WINDOW = "60 days"
INDEX_SCHEMA = "file_name string, index_year int, first_pos bigint, body string, landed_at timestamp"


def pair(records: DataFrame, parsed: DataFrame, window: str = WINDOW) -> DataFrame:
    """Records with the fields of their document; both are streams with an event time.

    ``records`` has ``landed_at``, ``parsed`` has ``fetched_at``.
    """
    records = records.where("url is not null").select(*POSITION, "ein", F.col("url").alias("record_url"), "landed_at")
    reach = F.expr(f"INTERVAL {window}")
    near = (F.col("fetched_at") >= F.col("landed_at") - reach) & (F.col("fetched_at") <= F.col("landed_at") + reach)
    return (records.withWatermark("landed_at", window)
            .join(parsed.withWatermark("fetched_at", window), (F.col("record_url") == F.col("url")) & near))


def start_pairing(spark: SparkSession, index_path: str, document_path: str, cat: Catalog, table_path: str,
                  checkpoint_path: str, window: str = WINDOW, files_per_batch: int = 100) -> StreamingQuery:
    """Starts pairing all that has landed since the last run; the query stops when it is done.

    The two paths hold Parquet files of index pieces and of documents.
    """
    def landing(path: str, schema: T.StructType | str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)

    records = index.full_forms(index.scan_index(landing(index_path, INDEX_SCHEMA), keep=("landed_at",)))
    parsed = extract.parse_documents(landing(document_path, DOCUMENT_SCHEMA), cat, keep=("url", "fetched_at"))
    rows = ingest.typed_filings(pair(records, parsed, window), cat)
    return (rows.writeStream.foreachBatch(lambda batch, _: append_new(batch, table_path, POSITION, ["index_year"]))
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())


def settle(spark: SparkSession, index_path: str, document_path: str, cat: Catalog, table_path: str) -> DataFrame:
    """The filing table with a row for every record that has landed.

    Only records that the streams left open are looked up in the stored documents. Placeholders are not
    stored, so that a document can still take their place.
    """
    records = index.full_forms(index.scan_index(spark.read.schema(INDEX_SCHEMA).parquet(index_path)))
    records = records.select(*POSITION, "ein", "url").dropDuplicates(POSITION)
    if tables.exists(spark, table_path):
        records = records.join(spark.read.schema("index_year int, index_pos bigint").parquet(table_path), POSITION, "left_anti")
    landed = documents.needed(spark.read.schema(DOCUMENT_SCHEMA).parquet(document_path), records)
    late = documents.join_by_url(records, ingest.parsed(landed, cat)).where("readable is not null")
    rows = ingest.typed_filings(late, cat)
    append_new(rows, table_path, POSITION, ["index_year"])
    stored = spark.read.schema(rows.schema).parquet(table_path)
    # a record without a document has no parsed fields
    nothing = ingest.parsed(landed.limit(0), cat)
    missing = documents.join_by_url(records.join(stored.select(*POSITION), POSITION, "left_anti"), nothing)
    return stored.unionByName(ingest.typed_filings(missing, cat))
