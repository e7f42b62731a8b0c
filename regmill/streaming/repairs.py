"""Idempotent backfill and recovery jobs for tables that have already been loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmill.operators.frames import rebalance_records
from regmill.operators.skew import lookup_join
from regmill.operators.xml_records import with_document, with_payload
from regmill.plans.bronze import LINEAGE_COLUMNS, bad_rows, quarantine
from regmill.plans.mifir import TRANSACTION_FIELDS
from regmill.plans.table import PAYLOAD, TablePlan
from regmill.reports.basis import IS_CANCEL, IS_NEW
from regmill.schemas.catalog import SchemaRelease
from regmill.schemas.xsd import parse_xsd
from regmill.sinks.batch_tables import BatchTable, MergedTable
from regmill.sources.unread_text import extract_closed_rows
from regmill.storage import Folder, Scratch
from regmill.streaming.tables import StreamingTables


class RecordCounts:
    """Enriches MiFIR envelopes with per-file counts of loaded rows, which headers do not provide.

    Counts that arrive before their envelope are retained and appear once the envelope is added.
    """

    COUNTS = ("number_of_records", "new_records", "cancel_records")

    def __init__(self, folder: Folder):
        self._files = MergedTable(folder, ["file_path"], self._per_file)

    def add_envelopes(self, envelopes_df: DataFrame, update_id: int) -> None:
        """Append envelopes with null counts. Any columns besides `file_path` may be included."""
        envelope_struct = F.struct(
            *envelopes_df.drop("file_path", *self.COUNTS).columns
        ).alias("envelope")
        null_counts = (F.lit(None).cast("long").alias(name) for name in self.COUNTS)
        self._files.append(
            envelopes_df.select("file_path", envelope_struct, *null_counts), update_id
        )

    def add_rows(self, raw_df: DataFrame, update_id: int) -> None:
        """Add per-file counts for `raw_df`, which must not repeat rows from earlier updates.

        Each `update_id` is applied only once.
        """
        actions_df = TRANSACTION_FIELDS.select(raw_df, "file_path", "action_type")
        count_exprs = (
            F.count("*"),
            F.count_if(F.expr(IS_NEW)),
            F.count_if(F.expr(IS_CANCEL)),
        )
        counts_df = actions_df.groupBy("file_path").agg(
            *(
                count_expr.alias(name)
                for count_expr, name in zip(count_exprs, self.COUNTS)
            )
        )
        null_envelope = F.lit(None).cast(self._files.read().schema["envelope"].dataType)
        self._files.append(counts_df.withColumn("envelope", null_envelope), update_id)

    def read(self) -> DataFrame:
        files_df = self._files.read().filter("envelope IS NOT NULL")
        return files_df.select("file_path", "envelope.*", *self.COUNTS).fillna(
            0, list(self.COUNTS)
        )

    def _per_file(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.groupBy("file_path").agg(
            F.max("envelope").alias("envelope"),
            *(F.sum(name).alias(name) for name in self.COUNTS),
        )


class BrokenFileRecovery:
    """Recovers the rows after a parse failure in malformed files from a job's unread text table.

    Recovered rows use the raw table's layout, with their file's lineage columns and their row
    number. `is_well_formed` distinguishes intact rows from malformed ones. The source files are
    not required.
    """

    def __init__(self, folder: Folder, release: SchemaRelease):
        self._release = release
        self._files, self._rows, self._rejected = (
            BatchTable(folder / name) for name in ("files", "raw", "quarantine")
        )

    def update(self, unread_df: DataFrame) -> None:
        """Resume any interrupted batch, then process the files not yet assigned to a batch."""
        self._recover(unread_df, self._files.last_batch())
        batch_id = self._files.last_batch() + 1
        files_df = unread_df.filter("chunk_no = 0").select(*LINEAGE_COLUMNS)
        if batch_id:
            files_df = files_df.join(self._files.read(), "file_path", "anti")
        if not batch_id or not files_df.isEmpty():
            self._files.append(
                files_df.withColumn("batch_id", F.lit(batch_id)), batch_id
            )
            self._recover(unread_df, batch_id)

    def read(self) -> DataFrame:
        return self._rows.read()

    def read_quarantine(self) -> DataFrame:
        return self._rejected.read()

    def _recover(self, unread_df: DataFrame, batch_id: int) -> None:
        if batch_id == self._rejected.last_batch():
            return
        release = self._release
        xml_text = F.make_valid_utf8(F.col("xml").cast("string"))
        files_df = self._files.read().filter(F.col("batch_id") == batch_id)
        extracted_df = extract_closed_rows(
            lookup_join(unread_df, files_df, ["file_path"], "semi"), release.row_tag
        )
        documents_df = with_document(
            rebalance_records(lookup_join(extracted_df, files_df, ["file_path"])),
            xml_text,
        )
        document = F.when(
            F.is_valid_utf8(F.col("xml").cast("string")), F.col("document")
        )
        recovered_df = with_payload(
            documents_df, xml_text, document, release.row_type, release.row_xsd
        ).select(
            *LINEAGE_COLUMNS,
            "row_no",
            document.isNotNull().alias("is_well_formed"),
            "corrupted_record",
            "rescued_data",
            PAYLOAD,
        )
        with Scratch.new(unread_df.sparkSession, "recovered") as scratch:
            recovered_df = scratch.store(recovered_df)
            self._rows.append(recovered_df, batch_id)
            self._rejected.append(quarantine(recovered_df, release.row_xsd), batch_id)


class QuarantineReplay:
    """Reparses each rejected row exactly once, using the constraints and types of another XSD.

    `rejected` is a streaming DataFrame over a raw or quarantine table. Results use the raw table's
    layout and are partitioned by `outcome` into recovered rows and rows that remain quarantined.
    """

    _TABLE = "replayed"

    def __init__(self, folder: Folder, rejected: DataFrame, row_xsd: str):
        self._xsd = row_xsd
        plan = TablePlan(self._TABLE, "rejected", self._reparse, ("outcome",))
        self._tables = StreamingTables(folder, {"rejected": rejected}, [plan])

    def update(self) -> None:
        self._tables.update()

    def read(self) -> DataFrame:
        return self._tables.read(self._TABLE)

    def _reparse(self, df: DataFrame) -> DataFrame:
        corrupted_record = F.col("corrupted_record")
        documents_df = with_document(
            rebalance_records(bad_rows(df).select(*LINEAGE_COLUMNS, corrupted_record)),
            corrupted_record,
        )
        row_type = parse_xsd(self._xsd).spark_type()
        parsed_df = with_payload(
            documents_df, corrupted_record, F.col("document"), row_type, self._xsd
        )
        outcome = F.when(corrupted_record.isNull(), "recovered").otherwise(
            "quarantined"
        )
        return parsed_df.select(
            *LINEAGE_COLUMNS,
            corrupted_record,
            "rescued_data",
            PAYLOAD,
            outcome.alias("outcome"),
        )
