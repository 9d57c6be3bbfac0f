"""Tables that are published at a fixed place, one complete version after another.

A new version is written beside the current one and becomes current when its
entry, an empty file, appears in the place's ``versions`` folder. Readers thus
always find a whole table, and a failed run leaves no trace in it.

A table may be cut into parts (months or hash buckets). A version then lists
where each part's files lie, so replacing a few parts leaves the files of all
others as they are.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricewave.config import delete_own, file_system

# How long a version stays readable after it was replaced, where versions expire.
RETAIN_SECONDS = 3600.0
PART = "part"
PARTS = f"{PART} string, folder string"


class EmptyResult(RuntimeError):
    """Raised instead of replacing a table with nothing."""


@dataclass(frozen=True, order=True)
class Version:
    """One published version: its number, its folder's name, and the token of the write that made it."""

    number: int
    name: str
    once: str

    @property
    def entry(self) -> str:
        return f"{self.number:012d}.{self.name}.{self.once}"


# Per place, the versions that this process published there, with the time since when nothing current needs them.
_own: dict[str, dict[Version, float | None]] = {}


def versions(spark: SparkSession, place: str) -> list[Version]:
    """All versions published at ``place``, oldest first."""
    fs, path = file_system(spark, f"{place}/versions")
    if not fs.exists(path):
        return []
    names = (status.getPath().getName().split(".", 2) for status in fs.listStatus(path))
    return sorted(Version(int(n[0]), n[1], n[2]) for n in names if len(n) == 3 and n[0].isdigit())


def current(spark: SparkSession, place: str) -> Version | None:
    """The version published last, or None."""
    return (versions(spark, place) or [None])[-1]


def published(spark: SparkSession, place: str) -> str:
    """The folder of the version published last at ``place``."""
    newest = current(spark, place)
    if newest is None:
        raise FileNotFoundError(f"nothing is published at {place}")
    return f"{place}/{newest.name}"


def is_published(spark: SparkSession, place: str) -> bool:
    """Whether anything has been published at ``place`` yet."""
    return current(spark, place) is not None


def publish(
    spark: SparkSession,
    place: str,
    write: Callable[[str], object],
    once: str = "",
    retain_seconds: float | None = None,
    needs: Callable[[str], set[str]] = lambda folder: set(),
) -> str:
    """Write a new version with ``write(folder)``, then make it the current one; returns its folder.

    With a token ``once``, a write that was already published under it isn't
    repeated, so a restarted stream may publish a batch again without effect.

    With ``retain_seconds``, versions that this process published here are
    deleted once they have been out of use for so long. ``needs`` names the older
    versions whose files the new one refers to. Versions of other processes
    are never deleted.
    """
    known = versions(spark, place)
    done = [v for v in known if once and v.once == once]
    if done:
        return f"{place}/{done[-1].name}"
    new = Version(known[-1].number + 1 if known else 0, uuid.uuid4().hex, once)
    folder = f"{place}/{new.name}"
    write(folder)
    fs, path = file_system(spark, f"{place}/versions/{new.entry}")
    fs.create(path, False).close()
    _retire(spark, place, new, needs(folder), retain_seconds)
    return folder


def _retire(spark: SparkSession, place: str, new: Version, needed: set[str], retain_seconds: float | None) -> None:
    now, own = time.monotonic(), _own.setdefault(place, {})
    for version, unused_since in own.items():
        if version.name not in needed and unused_since is None:
            own[version] = now
    own[new] = None
    if retain_seconds is None:
        return
    for version in [v for v, since in own.items() if since is not None and now - since >= retain_seconds]:
        delete_own(spark, f"{place}/versions/{version.entry}")
        delete_own(spark, f"{place}/{version.name}")
        del own[version]


# ------------------------------------------------------------------ parts


def parts(spark: SparkSession, place: str) -> dict[str, str]:
    """The current version's parts and the folder of each."""
    newest = current(spark, place)
    if newest is None:
        return {}
    # One row per part, of which a table has at most a few thousand.
    listed = spark.read.schema(PARTS).parquet(f"{place}/{newest.name}/parts").collect()
    return {r[PART]: f"{place}/{r.folder}" for r in listed}


def read_parts(spark: SparkSession, place: str, schema: T.StructType, only: Iterable[str] | None = None) -> DataFrame:
    """The table at ``place``, or some of its parts; no rows if there are none."""
    found = parts(spark, place)
    folders = [found[part] for part in sorted(found if only is None else found.keys() & set(only))]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def publish_parts(
    rows: DataFrame,
    place: str,
    replaced: Iterable[str] | None = None,
    once: str = "",
    retain_seconds: float | None = None,
) -> None:
    """Publish rows at ``place``, cut into parts by their ``part`` column.

    Without ``replaced`` the rows are the whole table. Otherwise they replace
    just those parts, which may come out empty; all other parts keep their
    files. A table without any row left is never published: EmptyResult.
    Part names consist of letters, digits and dashes.
    """
    spark = rows.sparkSession
    kept = {}
    if replaced is not None:
        gone = set(replaced)
        kept = {part: folder.removeprefix(f"{place}/") for part, folder in parts(spark, place).items() if part not in gone}

    def write(folder: str) -> None:
        # Rebalancing gathers each part into files of even size, however unequal the parts are.
        rows.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{folder}/rows")
        fs, path = file_system(spark, f"{folder}/rows")
        found = [re.fullmatch(rf"{PART}=([\w-]+)", status.getPath().getName()) for status in fs.listStatus(path)]
        listed = kept | {m[1]: f"{folder.removeprefix(f'{place}/')}/rows/{m[0]}" for m in found if m}
        if not listed:
            raise EmptyResult(f"refusing to publish an empty table at {place}")
        spark.createDataFrame(sorted(listed.items()), PARTS).coalesce(1).write.parquet(f"{folder}/parts")

    publish(spark, place, write, once, retain_seconds, lambda _: {folder.split("/")[0] for folder in kept.values()})
