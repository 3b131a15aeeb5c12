"""Recovery jobs for posts split during loading and archives inconsistent with their manifest."""

import logging
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import digest, is_full_match
from postflow.operators.joins import (
    broadcast_if_small,
    find_new_rows,
    prefilter_by_keys,
)
from postflow.operators.messages import filter_accepted
from postflow.operators.posts import filter_not_null
from postflow.operators.ranking import first_per_key
from postflow.plans.archive import compare_with_manifest
from postflow.schemas import (
    ARCHIVE_FILE_SCHEMA,
    ARCHIVE_MANIFEST_SCHEMA,
    STORED_POST_SCHEMA,
    TAGGED_FIELDS,
)
from postflow.session import materialize, work_folder
from postflow.sources.archive import (
    DATA_FILE_SUFFIX,
    HEADER,
    records_in,
    with_typed_send_time,
)
from postflow.sources.commits import FolderTable
from postflow.sources.posts_table import PostsFolder
from postflow.sources.snapshots import copy_posts_table, read_table

log = logging.getLogger(__name__)

RECOVERED_RECORDS_PER_FILE = 1_000


def restore_posts(table: PostsFolder, records: DataFrame, folder: str) -> DataFrame:
    """Repair rows of ``table`` with null content or send time, and return each with its action.

    A row with a non-numeric id is a fragment and is ``removed``. Other rows are ``restored`` from
    the first complete archive record in ``records`` with the same id, or left ``unresolved``. The
    original rows are backed up under ``folder`` before the table is updated in a single commit.
    Columns that are not in the archive keep their values.
    """
    table = table.with_all_columns()
    extra_columns = table.schema.names[len(TAGGED_FIELDS) :]
    posts = table.read()
    is_corrupt = F.col("content").isNull() | F.col("send_time").isNull()
    corrupt_posts = materialize(posts.filter(is_corrupt))
    complete = filter_not_null(
        with_typed_send_time(filter_accepted(records)), "content", "send_time"
    )
    row_struct = F.struct(*TAGGED_FIELDS)
    archived_posts = complete.select(
        "post_id", row_struct.alias("archived"), "archive_order"
    )
    candidates = prefilter_by_keys(archived_posts, corrupt_posts.select("post_id"))
    earliest_records = first_per_key(candidates, ["post_id"], ["archive_order"])
    action = (
        F.when(~is_full_match("post_id", "[0-9]+"), "removed")
        .when(F.col("archived").isNotNull(), "restored")
        .otherwise("unresolved")
    )
    repairs = materialize(
        corrupt_posts.join(earliest_records.hint("merge"), "post_id", "left").select(
            row_struct.alias("old"),
            F.when(action == "restored", F.col("archived"))
            .otherwise(row_struct)
            .alias("new"),
            action.alias("repair_action"),
            *extra_columns,
        )
    )
    changed = repairs.filter("repair_action != 'unresolved'")
    if not changed.isEmpty():
        version = table.live_commits()[-1].token
        replaced_posts(table.spark, folder).append(changed.select("old.*"), version)
        retained = repairs.filter("repair_action != 'removed'").select(
            "new.*", *extra_columns
        )
        table.replace(posts.filter(~is_corrupt).unionByName(retained))
    return repairs.select("new.*", "repair_action")


def replaced_posts(spark: SparkSession, folder: str) -> FolderTable:
    """Return the backup table of original rows that ``restore_posts`` removed or replaced."""
    return FolderTable(spark, f"{folder}/replaced", STORED_POST_SCHEMA)


def restore_split_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore posts corrupted by a loader that split records at line breaks.

    Works on a copy, uses only committed archive files, and returns one row per corrupt post.
    """
    manifest = read_table(spark, data_dir, "archive_manifest")
    files = read_table(spark, data_dir, "archive_files").join(
        manifest, "file_name", "left_semi"
    )
    order = F.struct("written_at", "file_name", "place")
    records = records_in(files, "written_at", "place").withColumn(
        "archive_order", order
    )
    return restore_posts(
        copy_posts_table(spark, data_dir), records, work_folder(spark, "restore")
    )


class ArchiveSnapshot:
    """An archive's files and manifest as tables, plus backups of the rows ``salvage`` removes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.files = FolderTable(spark, f"{folder}/files", ARCHIVE_FILE_SCHEMA)
        self.manifest = FolderTable(
            spark, f"{folder}/manifest", ARCHIVE_MANIFEST_SCHEMA
        )
        self.retired_files = FolderTable(
            spark, f"{folder}/retired", ARCHIVE_FILE_SCHEMA
        )
        self.dropped_entries = FolderTable(
            spark, f"{folder}/dropped", ARCHIVE_MANIFEST_SCHEMA
        )

    def salvage(self) -> DataFrame:
        """Quarantine files that do not match the manifest and return the recovered records.

        Complete records not found in any valid file are committed to new files before anything is
        removed. If a run is interrupted, the next one finds each record in its old or new file.
        """
        files = self.files.read()
        manifest = self.manifest.read()
        file_prefix = f"rescued-{uuid.uuid4().hex}"
        mismatches = compare_with_manifest(files, manifest).filter(
            F.col("file_status") != "ok"
        )
        mismatches = broadcast_if_small(materialize(mismatches.select("file_name")))
        if count := mismatches.count():
            invalid_files = materialize(
                files.join(mismatches, "file_name", "left_semi")
            )
            self._commit(
                _find_recoverable_records(
                    invalid_files, files.join(mismatches, "file_name", "left_anti")
                ),
                file_prefix,
            )
            self.retired_files.append(invalid_files)
            self.files.replace(
                self.files.read().join(mismatches, "file_name", "left_anti")
            )
            self.dropped_entries.append(
                manifest.join(mismatches, "file_name", "left_semi").distinct()
            )
            self.manifest.replace(
                self.manifest.read().join(mismatches, "file_name", "left_anti")
            )
            log.info(
                "took %d uncommitted, damaged or missing files out of the archive",
                count,
            )
        recovered_files = self.files.read().filter(
            F.col("file_name").startswith(file_prefix)
        )
        return records_in(recovered_files).select(*TAGGED_FIELDS)

    def _commit(self, records: DataFrame, prefix: str) -> None:
        records = materialize(records)
        if not (count := records.count()):
            return
        bucket = F.pmod(
            F.xxhash64("text"), F.lit(math.ceil(count / RECOVERED_RECORDS_PER_FILE))
        )
        file_name = F.format_string(f"{prefix}-%d{DATA_FILE_SUFFIX}", bucket).alias(
            "file_name"
        )
        body = F.concat_ws(
            "\n", F.lit(HEADER), F.sort_array(F.collect_list("text")), F.lit("")
        )
        bodies = records.groupBy(file_name).agg(body.alias("body"))
        new_files = materialize(bodies.withColumn("written_at", F.current_timestamp()))
        last_batch = self.manifest.read().agg(F.max("batch_id")).first()[0] or 0
        entry = {
            "batch_id": F.lit(last_batch + 1),
            "size_bytes": F.octet_length("body"),
        }
        self.files.append(new_files)
        self.manifest.append(
            new_files.withColumns({key: entry[key].cast("bigint") for key in entry})
        )


def salvage_archive_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with its manifest without losing any complete records.

    Works on a copy and returns the recovered records, read back from their new files.
    """
    archive = ArchiveSnapshot(spark, work_folder(spark, "salvage"))
    archive.files.append(read_table(spark, data_dir, "archive_files"))
    archive.manifest.append(read_table(spark, data_dir, "archive_manifest"))
    return archive.salvage()


def _find_recoverable_records(
    invalid_files: DataFrame, valid_files: DataFrame
) -> DataFrame:
    """Return the ``text`` of each complete record in ``invalid_files`` but not ``valid_files``."""

    def parse_complete_records(files: DataFrame) -> DataFrame:
        records = filter_accepted(records_in(files, "text", "is_closed")).filter(
            "is_closed"
        )
        return records.select(
            digest(F.to_json(F.struct(*TAGGED_FIELDS))).alias("fields"), "text"
        )

    deduplicated = (
        parse_complete_records(invalid_files)
        .groupBy("fields")
        .agg(F.min("text").alias("text"))
    )
    candidates = materialize(deduplicated)
    return find_new_rows(
        candidates,
        parse_complete_records(valid_files).select("fields").distinct(),
        ["fields"],
    )
