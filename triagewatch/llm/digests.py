"""SHA-256 digests of long sorted lists, whose items are never all in one place."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_digests(rows: DataFrame, group: list[str], item: str) -> DataFrame:
    """For each group (whole numbers), ``sha256`` of its items (whole numbers) in ascending order, joined by commas.

    Items are sorted over all tasks and joined to pieces there; a group's pieces then go through
    one task in their order, which keeps no more than the digest so far.
    """
    def runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, int, int]]:
        keys = list(zip(*(batch.column(c).to_pylist() for c in group), strict=True))
        start = 0
        for i in range(1, len(keys) + 1):
            if i == len(keys) or keys[i] != keys[start]:
                yield keys[start], start, i
                start = i

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(item).to_pylist()
            found = [(*key, items[a], ",".join(map(str, items[a:b]))) for key, a, b in runs(batch)]
            if found:
                yield pa.record_batch([pa.array(x) for x in zip(*found, strict=True)], [*group, "first", "piece"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            done, texts = [], batch.column("piece").to_pylist()
            for key, a, b in runs(batch):
                if key != now:
                    if sha:
                        done.append((*now, sha.hexdigest()))
                    now, sha, joined = key, hashlib.sha256(), texts[a:b]
                else:
                    joined = ["", *texts[a:b]]
                sha.update(",".join(joined).encode())
            if done:
                yield pa.record_batch([pa.array(x) for x in zip(*done, strict=True)], [*group, "sha256"])
        if sha:
            yield pa.record_batch([pa.array([x]) for x in (*now, sha.hexdigest())], [*group, "sha256"])

    keys = ", ".join(f"{c} long" for c in group)
    joined = rows.select(*group, item).repartitionByRange(*group, item).sortWithinPartitions(*group, item).mapInArrow(
        pieces, f"{keys}, first long, piece string")
    return joined.repartition(*(F.col(c) for c in group)).sortWithinPartitions(*group, "first").mapInArrow(digests, f"{keys}, sha256 string")
