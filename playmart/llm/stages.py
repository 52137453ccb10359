"""Run a checkpointed pipeline over a corpus, resuming after the last completed stage.

Each stage attempt writes a Parquet table to a unique path. A small commit marker,
``<stage>.json``, then records the completed table; output from other attempts is never read.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.files import Location, ManagedFolder
from playmart.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

Stage = Callable[[DataFrame], DataFrame]


def run_stages(
    spark: SparkSession,
    source: str,
    stages: Sequence[tuple[str, Stage]],
    checkpoint_dir: str,
) -> str:
    """Apply the named stages in order to the table at ``source`` and return the final output path.

    Stages already committed in ``checkpoint_dir`` are skipped. They are identified only by name and
    input path, so use a new directory when the source data or a stage's configuration changes.
    """
    source = str(Location(spark, source))
    for name, stage in stages:
        commit_marker = Location(spark, f"{checkpoint_dir}/{name}.json")
        if not commit_marker.exists():
            _run_stage(
                spark,
                stage,
                source,
                ManagedFolder(spark, checkpoint_dir, name),
                commit_marker,
            )
        metadata = json.loads(commit_marker.read_text())
        if metadata["source"] != source:
            raise ValueError(
                f"{commit_marker} was made from {metadata['source']}, not from {source}"
            )
        log.info("%s: %d rows in %s", name, metadata["rows"], metadata["result"])
        source = metadata["result"]
    return source


def _run_stage(
    spark: SparkSession,
    stage: Stage,
    source: str,
    attempt_dir: ManagedFolder,
    commit_marker: Location,
) -> None:
    output_path = str(attempt_dir)
    # Clean up the stage's scratch tables as soon as its output is written.
    with scratch_scope():
        stage(spark.read.parquet(source)).write.parquet(output_path)
    metadata = {
        "source": source,
        "result": output_path,
        "rows": spark.read.parquet(output_path).count(),
    }
    temp_marker = Location(spark, f"{attempt_dir}/_receipt.json")
    temp_marker.write_text(json.dumps(metadata))
    temp_marker.rename(commit_marker)
