"""Build a sample warehouse for analysts: sampled listeners' plays and the rows they reference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import map_jobs
from playmart.model import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Table
from playmart.operators.conform import carried
from playmart.operators.joins import skewed_join, union_all
from playmart.sources.warehouse import Warehouse
from playmart.star import is_paid

_HASH_BUCKETS = 1_000_000


def sample_listeners(
    tables: Mapping[str, DataFrame],
    target: Warehouse,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Sample listeners with probability ``fraction`` and write their star schema to ``target``.

    Sampling hashes the user id, so it is deterministic and sampled listeners stay in the sample as
    the warehouse grows. Returns the sampled users with their play count and ``stratum``, which is
    ``paid`` if they have any play at that level.
    """
    tables = {name: carried(df) for name, df in tables.items()}
    bucket = F.pmod(F.xxhash64("user_id", F.lit(seed)), F.lit(_HASH_BUCKETS))
    plays = target.replace(
        SONGPLAYS, tables[SONGPLAYS.name].filter(bucket < fraction * _HASH_BUCKETS)
    ).rows

    def copy_dimension(table: Table, *extra_refs: DataFrame) -> None:
        keys_df = union_all(
            df.select(table.key) for df in (plays, *extra_refs)
        ).distinct()
        target.replace(
            table, skewed_join(tables[table.name], keys_df, [table.key], "left_semi")
        )

    map_jobs(target.spark, copy_dimension, (USERS, SONGS, TIME))
    copy_dimension(ARTISTS, target.read(SONGS))

    stratum = F.when(F.bool_or(is_paid()), "paid").otherwise("free")
    return plays.groupBy("user_id").agg(
        stratum.alias("stratum"), F.count("*").alias("play_count")
    )
