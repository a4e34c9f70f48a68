"""Build small input table folders for tests from Python rows."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from reelscope.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def video(media_id, duration_ms=60_000, fps=2.0, game="ranked", ext="webm",
          uploader="u1", uploaded_at=T0, recorded_at=T0):
    return (media_id, f"{media_id}.{ext}", game, duration_ms, fps, 1280, 720, None, None,
            recorded_at, uploaded_at, uploader)


def annotation(ann_id, video_name, start, end, label, annotator="a1", submitted_at=T0):
    return (ann_id, video_name, start, end, label, annotator, submitted_at)


def frame(media_id, idx, pts_ms, emb=None, file=None, ingested_at=T0):
    if emb is None:
        emb = [float(idx)] * 16
    return (media_id, idx, pts_ms, file or f"frame_{idx + 1:04d}.jpg", emb, ingested_at)


def write_tables(spark, root: str, **tables) -> str:
    """Write each given table (name=rows) as Parquet under a new folder.

    Tables not given are written empty, so every job finds all its inputs.
    """
    folder = os.path.join(root, "tables-" + uuid.uuid4().hex[:8])
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
