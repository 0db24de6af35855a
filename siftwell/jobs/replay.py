"""Job that reroutes quarantined log lines to the service inferred from their pod.

A replay first stages all its output, both rerouted and still-quarantined lines, as a plan in the quarantine's
``_replays`` folder. It then commits the staged files and finally marks the source files as superseded. The next run
resumes an interrupted replay from its plan. No other job should write to the quarantine concurrently.
"""

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from siftwell.functions.times import hour_label
from siftwell.jobs.bookkeeping import ObservedMetrics, retire_files
from siftwell.operators.logs import CATEGORY_LABEL, infer_category_by_pod
from siftwell.session import materialize
from siftwell.sources.files import FileStore, RetireCallback, unique_name
from siftwell.sources.log_tree import LogQuarantine, ServiceFolders

log = logging.getLogger(__name__)


def _write_replay_plan(
    spark: SparkSession, quarantined: LogQuarantine, routed: ServiceFolders, label: str
) -> dict[str, int]:
    # Infer categories from each routed line's own label, never from its folder name.
    lines = infer_category_by_pod(
        quarantined.read(), routed.read_without_category(), label
    )
    folder_col = F.concat(
        F.lit("status="), "status", F.lit("/hour="), hour_label("file_hour")
    )
    has_category = F.col("category").isNotNull()
    # These metrics are exact: they are observed in the final stage, where Spark counts each partition only once.
    metrics = ObservedMetrics(
        lines.withColumn("folder", folder_col),
        F.count_if(has_category).alias("moved"),
        F.count_if(~has_category).alias("stayed"),
        F.collect_set(F.when(has_category, F.col("folder"))).alias("changed"),
    )
    lines = materialize(metrics.frame)
    counts = metrics.counts()
    if changed := counts.pop("changed"):
        store = FileStore(spark, quarantined.root)
        changed_folders = set(changed)
        with store.draft_folder(quarantined.root) as staging_dir:
            ServiceFolders(spark, f"{staging_dir}/moved", label).add(
                lines.filter(has_category)
            )
            LogQuarantine(spark, f"{staging_dir}/stayed").add(
                lines.filter(~has_category & F.col("folder").isin(changed))
            )
            source_files = [
                file
                for file in quarantined.files()
                if file.rpartition("/")[0] in changed_folders
            ]
            store.write_text(f"{staging_dir}/sources", "\n".join(source_files))
            store.move(staging_dir, f"{quarantined.root}/_replays/{unique_name()}")
    return counts


def _apply_pending_plans(
    spark: SparkSession,
    quarantined: LogQuarantine,
    routed: ServiceFolders,
    retire: RetireCallback | None,
) -> None:
    store = FileStore(spark, quarantined.root)
    for plan_name in set(store.folders(f"{quarantined.root}/_replays")).difference(
        quarantined.superseding_lists()
    ):
        plan_dir = f"{quarantined.root}/_replays/{plan_name}"
        moved = ServiceFolders(spark, f"{plan_dir}/moved")
        remaining = LogQuarantine(spark, f"{plan_dir}/stayed")
        for staged, target in ((moved, routed), (remaining, quarantined)):
            for file in staged.files():
                store.put_in_place(f"{staged.root}/{file}", f"{target.root}/{file}")
        retire_files(
            quarantined.supersede(
                store.read_text(f"{plan_dir}/sources").split("\n"), plan_name
            ),
            retire,
        )


def replay_quarantine(
    spark: SparkSession,
    quarantine: str,
    routed_root: str,
    label: str = CATEGORY_LABEL,
    retire: RetireCallback | None = None,
) -> dict[str, int]:
    """Move each quarantined line to the folder of its pod's most recent service, preserving its hour.

    Unmatched lines remain quarantined. Both roots must be on the same file system. Superseded quarantine files are
    passed to ``retire``. Returns the counts of moved and remaining lines, excluding resumed plans.
    """
    FileStore(spark, quarantine).require(quarantine)
    quarantined = LogQuarantine(spark, quarantine)
    routed = ServiceFolders(spark, routed_root, label)
    _apply_pending_plans(spark, quarantined, routed, retire)
    counts = _write_replay_plan(spark, quarantined, routed, label)
    _apply_pending_plans(spark, quarantined, routed, retire)
    log.info("Replayed the quarantine: %s", counts)
    return counts
