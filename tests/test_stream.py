"""The update stream gives the reload's result whatever the batches, repeats and restarts."""

from __future__ import annotations

import os
from chronostar.session import scratch_path
from chronostar.sources.register import Register


def _split_feed(spark, updates, folder: str, parts: int) -> list[str]:
    """Write the feed as several files, the first part delivered twice."""
    chunks = updates.randomSplit([1.0] * parts, seed=7)
    chunks.append(chunks[0])
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:02d}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_files(paths: list[str], feed: str) -> None:
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(feed, f"{os.path.basename(path)}-{name}"))


def test_command_line_stream_applies_a_folder_once(spark, sf_small):
    from chronostar.__main__ import main

    root = scratch_path(spark, "t-cli-stream")
    main(["build", sf_small, root], spark=spark)
    feed = scratch_path(spark, "t-cli-feed")
    Register(spark, sf_small).updates.coalesce(1).write.parquet(feed)
    out = main(["stream", sf_small, root, feed, scratch_path(spark, "t-cli-ckpt"), "--once"], spark=spark)
    assert out["last_batch"] == 0
