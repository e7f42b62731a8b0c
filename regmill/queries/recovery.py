"""Load partially malformed files and recover the rows that follow a parse error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmill.plans import emir
from regmill.plans.bronze import FILE_ERROR_COLUMN
from regmill.queries.inputs import (
    load_schema_catalog,
    get_current_release,
    create_scratch_job,
)
from regmill.settings import EMIR
from regmill.streaming.repairs import BrokenFileRecovery

_TRADE_COLUMNS = ("trade_id", "reporter_lei", "notional_first_leg_amount")


def load_and_recover(files: DataFrame, data_dir: str) -> DataFrame:
    """Load the EMIR landing table `files` and return every closed XML row element.

    A row's `status` is LOADED if it ends before the file's first parse error. Later rows are
    RECOVERED if their XML is well-formed and DAMAGED otherwise. Schemas are read from `data_dir`.
    """
    spark = files.sparkSession
    job = create_scratch_job(spark, data_dir, EMIR)
    job.deliver(files)
    job.load(*job.bronze_names)
    release = get_current_release(load_schema_catalog(spark, data_dir), EMIR)
    recovery = BrokenFileRecovery(job.tables.folder / "recovered", release)
    recovery.update(job.read(EMIR.unread_table))

    loaded = job.read(EMIR.raw_table).filter(F.isnull(FILE_ERROR_COLUMN))
    status = F.when(F.col("is_well_formed"), "RECOVERED").otherwise("DAMAGED")
    return _select_recovery_columns(
        loaded.withColumn("status", F.lit("LOADED"))
    ).unionByName(
        _select_recovery_columns(recovery.read().withColumn("status", status))
    )


def _select_recovery_columns(df: DataFrame) -> DataFrame:
    corrupted_record = F.col("corrupted_record")
    validation_columns = {
        "is_good": corrupted_record.isNull(),
        "damaged_text": F.when(F.col("status") == "DAMAGED", corrupted_record),
    }
    output_columns = (
        "file_path",
        "row_no",
        "status",
        "is_good",
        *_TRADE_COLUMNS,
        "damaged_text",
    )
    return emir.TRADE_FIELDS.select(df.withColumns(validation_columns), *output_columns)
