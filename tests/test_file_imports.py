"""Files in tables: sheets, cut lists, images, recordings, arrays and JSON, each against an independent reading."""

from __future__ import annotations

import csv
import io
import json
import random
import struct
import wave
import zlib

import numpy as np
import pytest

from reelscope.operators import cuts
from reelscope.plans import imports
from reelscope.sources.files import PART_BYTES, PNG_PASSES, decode_png, gathered_rows, sheet_records
from reelscope.sources.tables import Tables
from tables import frame, video, write_tables


def by_path(spark, path):
    return {r.path: r for r in spark.read.parquet(str(path)).collect()}


# ---------------------------------------------------------------- label sheets

SHEET = ('﻿label,extra,start_time,video_name,end_time\r\n'
         'ACE,"a, ""b""\nc",0:00:01,v1.webm,0:00:05\r\n'
         '\r\n'
         ' Clutch ,,0:00:09,"v1.webm ",0:00:05\r\n'
         'ACE,x\r\n'
         ',,abc,v1.webm,0:00:05\n'
         'ACE,"",0:00:01,v1.webm,0:00:05')  # no final line break


def test_label_sheets(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), videos=[video("v1")], label_files=[
        ("sheets/a.csv", SHEET.encode()), ("sheets/b.csv", b"video,start_time,end_time,label\nv1.webm,0:00:01,0:00:02,ACE\n"),
        ("sheets/c.csv", b""), ("sheets/d.csv", b"\xff\xfe\x00"), ("cuts/e.tsv", b"v1.webm\t0:00:01\t0:00:02")])
    found = imports.import_annotation_files(spark, folder, f"{tmp_path}/clean", f"{tmp_path}/quarantine", f"{tmp_path}/rejects")
    rows = sorted(found.collect(), key=lambda r: r.row_no)
    assert {r.path for r in rows} == {"sheets/a.csv"}
    assert [(r.row_no, r.video_name, r.start_time, r.label, r.media_id, r.status) for r in rows] == [
        (1, "v1.webm", "0:00:01", "ACE", "v1", "ok"), (2, "v1.webm ", "0:00:09", " Clutch ", "v1", "inverted"),
        (3, None, None, "ACE", None, "bad_time"), (4, "v1.webm", "abc", None, "v1", "bad_time"),
        (5, "v1.webm", "0:00:01", "ACE", "v1", "ok")]
    clean = spark.read.parquet(f"{tmp_path}/clean")
    assert clean.columns == Tables(spark, folder).annotations.columns and clean.select("ann_id").distinct().count() == 2
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 3
    rejects = by_path(spark, tmp_path / "rejects")
    assert set(rejects) == {"sheets/b.csv", "sheets/c.csv", "sheets/d.csv"} and "video_name" in rejects["sheets/b.csv"].error


def test_records_equal_the_csv_module():
    rng = random.Random(3)
    for _ in range(300):
        rows = [["".join(rng.choice('ab",\n ;') for _ in range(rng.randrange(6))) for _ in range(3)] for _ in range(4)]
        text = io.StringIO()
        csv.writer(text, lineterminator=rng.choice(["\n", "\r\n"])).writerows(rows)
        assert list(sheet_records(text.getvalue())) == rows


def test_given_sheets(spark, mid_dir):
    expected = 0
    for r in Tables(spark, mid_dir).label_files.collect():
        table = list(csv.reader(io.StringIO(bytes(r.content).decode("utf-8-sig"), newline=""))) if r.path.startswith("sheets/") else []
        if table and {"video_name", "start_time", "end_time", "label"} <= set(table[0]):
            expected += sum(bool(record) for record in table[1:])
    assert imports.import_annotation_files(spark, mid_dir).count() == expected > 0


# ---------------------------------------------------------------- cut lists

def test_cut_lists_resume(spark, tmp_path):
    lists = [("cuts/a.tsv", "﻿in/v1.webm\t0:00:01\t0:00:03\r\nin/v1.webm\t0:00:02\t0:00:04\n# made-up comment\n"
                            "in/v1.webm\t0:00:04\t0:00:02\nin/v9.webm\t0:00:01\t0:00:02\nin/v1.webm\t0:00:01\t0:00:03\tx".encode()),
             ("cuts/b.tsv", b"other/v1.mp4\t0:00:01\t0:00:03\nv2.webm\t0:00:00\t0:00:09\nv1.webm\t0:00:03\t0:00:05")]
    frames = [frame("v1", i, 500 * i) for i in range(20)] + [frame("v1", 2, 1000), frame("v1", 30, 1500, emb=[1.0])]
    folder = write_tables(spark, str(tmp_path), videos=[video("v1"), video("v2")], frame_vectors=frames, label_files=lists,
                          cut_files=[("segments/v1_0-00-03-0-00-05.webm", 5)])
    expected = {"segments/v1_0-00-01-0-00-03.webm": 5, "segments/v1_0-00-02-0-00-04.webm": 4, "segments/v2_0-00-00-0-00-09.webm": 0}
    found = imports.run_cut_lists(spark, folder, reject_path=f"{tmp_path}/rejects")
    assert {r.path: r.n_frames for r in found.collect()} == expected
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 4

    # A run that stops after writing frames, before they are listed as done.
    t, out = Tables(spark, folder), f"{tmp_path}/out"
    pending = found.drop("n_frames")
    cuts.write_cuts(pending.where("path like '%0-00-03.webm'"), t.frame_vectors, out)
    first = {r[0] for r in spark.read.parquet(f"{out}/done").collect()}
    unlisted = pending.where("path like '%0-00-04.webm'")
    written = cuts.range_join(unlisted, t.frame_vectors.select("media_id", "frame_idx", "pts_ms", "embedding"))
    written.drop("start_ms", "end_ms").write.mode("append").partitionBy("path").parquet(f"{out}/frames")
    assert cuts.write_cuts(pending, t.frame_vectors, out, cuts_at_once=1) == 2 and len(first) == 1
    assert {r.path: r["count"] for r in spark.read.parquet(f"{out}/frames").groupBy("path").count().collect()} == {
        path: n for path, n in expected.items() if n}
    assert cuts.write_cuts(pending, t.frame_vectors, out) == 0
    assert spark.read.parquet(f"{out}/done").count() == 3


# ---------------------------------------------------------------- images

def encode_png(samples: np.ndarray, colour: int, depth: int, interlaced: bool, palette: bytes = b"") -> bytes:
    """A PNG file of samples (height, width, channels), its lines predicted in all five ways in turn."""
    height, width, channels = samples.shape
    lines, number = b"", 0
    for left, top, right, down in PNG_PASSES if interlaced else [(0, 0, 1, 1)]:
        part = samples[top::down, left::right]
        if not part.size:
            continue
        step, above = max(1, channels * depth // 8), None
        for line in part:
            if depth == 16:
                raw = line.astype(">u2").tobytes()
            elif depth == 8:
                raw = line.astype(np.uint8).tobytes()
            else:
                bits = "".join(f"{v:0{depth}b}" for v in line.ravel())
                raw = bytes(int(bits[i:i + 8].ljust(8, "0"), 2) for i in range(0, len(bits), 8))
            above = above or bytes(len(raw))
            kind, number, out = number % 5, number + 1, bytearray()
            for i, value in enumerate(raw):
                a, b, c = (raw[i - step] if i >= step else 0), above[i], (above[i - step] if i >= step else 0)
                nearest = min((abs(b - c), 0, a), (abs(a - c), 1, b), (abs(a + b - 2 * c), 2, c))[2]
                out.append((value - [0, a, b, (a + b) // 2, nearest][kind]) & 255)
            lines, above = lines + bytes([kind]) + bytes(out), raw
    section = lambda name, body: struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body))
    packed = zlib.compress(lines)
    return (b"\x89PNG\r\n\x1a\n" + section(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlaced))
            + (section(b"PLTE", palette) if palette else b"") + section(b"IDAT", packed[:9]) + section(b"IDAT", packed[9:])
            + section(b"IEND", b""))


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("colour,depth", [(0, 1), (0, 2), (0, 4), (0, 8), (0, 16), (2, 8), (2, 16), (3, 2), (3, 8), (4, 8), (6, 8), (6, 16)])
def test_images_of_every_kind(colour, depth, interlaced):
    rng = np.random.default_rng(depth)
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour]
    samples = rng.integers(0, 2 ** depth, (11, 13, channels))
    palette = rng.integers(0, 256, (2 ** depth, 3)).astype(np.uint8) if colour == 3 else None
    found = decode_png(encode_png(samples, colour, depth, interlaced, palette.tobytes() if colour == 3 else b""))
    if colour == 3:
        expected = palette[samples[:, :, 0]]
    else:
        shades = samples // 256 if depth == 16 else samples * 255 // (2 ** depth - 1)
        expected = shades[:, :, :3] if channels >= 3 else np.repeat(shades[:, :, :1], 3, axis=2)
    assert np.array_equal(found, expected)


def test_broken_images_are_put_aside(spark, tmp_path):
    good = encode_png(np.arange(24).reshape(2, 4, 3), 2, 8, False)
    images = {"frames/v1/a.PNG": good, "deep/frames/v1/b.png": good, "frames/v1/c.png": good[:-20], "frames/v1/d.png": b"",
              "frames/v1/e.txt": b"made-up notes", "frames/v1/f.png": good[:50] + b"\0" + good[51:], "frames/v1/g.png": None}
    folder = write_tables(spark, str(tmp_path), frame_images=list(images.items()))
    rows = imports.read_frame_images(spark, folder, f"{tmp_path}/rejects").collect()
    assert sorted((r.media_id, r.frame_file, r.height, r.width, bytes(r.rgb)) for r in rows) == [
        ("v1", "a.PNG", 2, 4, bytes(range(24))), ("v1", "b.png", 2, 4, bytes(range(24)))]
    assert set(by_path(spark, tmp_path / "rejects")) == set(images) - {"frames/v1/a.PNG", "deep/frames/v1/b.png"}


# ---------------------------------------------------------------- recordings

def test_recordings_feed_the_audio_jobs(spark, tmp_path):
    rng = np.random.default_rng(5)
    pcm = rng.integers(-2**15, 2**15, (9000, 2)).astype("<i2").tobytes()
    plain = io.BytesIO()
    with wave.open(plain, "wb") as out:
        out.setnchannels(2), out.setsampwidth(2), out.setframerate(16000), out.writeframes(pcm)
    plain = plain.getvalue()
    note = b"LIST" + struct.pack("<I", 3) + b"abc\0"   # odd length, so a filler byte follows
    piped = plain[:12] + note + plain[12:40] + b"\xff\xff\xff\xff" + pcm + b"\x01"
    files = {"audio/a.wav": plain + note, "audio/b.wav": piped, "audio/c.wav": plain[:30], "audio/d.wav": b"", "audio/e.wav": b"<html>",
             "audio/f.wav": plain[:34] + b"\x08" + plain[35:], "audio/g.txt": plain, "audio/h.wav": plain[:44]}
    folder = write_tables(spark, str(tmp_path), saved_files=list(files.items()))
    rows = imports.import_recordings(spark, folder, f"{tmp_path}/chunks", f"{tmp_path}/rejects").orderBy("path", "chunk_idx").collect()
    assert [(r.media_id, r.chunk_idx, r.first_sample, len(r.pcm)) for r in rows] == [
        (m, i, 4096 * i, n) for m in "ab" for i, n in enumerate([16384, 16384, 3232])]
    assert all(b"".join(bytes(r.pcm) for r in rows if r.media_id == m) == pcm for m in "ab")
    assert set(by_path(spark, tmp_path / "rejects")) == {f"audio/{m}.wav" for m in "cdef"}

    from reelscope.operators.audio import decode_audio
    heard = {r.media_id: r for r in decode_audio(spark.read.parquet(f"{tmp_path}/chunks")).collect()}
    direct = np.frombuffer(pcm, "<i2").reshape(-1, 2).mean(axis=1) / 32768
    assert heard["a"].peak == heard["b"].peak == pytest.approx(np.abs(direct).max())


# ---------------------------------------------------------------- matrices and texts

def test_feature_files(spark, tmp_path):
    def saved(array, **options):
        out = io.BytesIO()
        np.save(out, array, **options)
        return out.getvalue()

    m = np.random.default_rng(1).standard_normal((5, 3))
    files = {"frame_feats/a.npy": saved(m), "frame_feats/b.npy": saved(np.asfortranarray(m.astype(np.float32))),
             "audio_feats/a.npy": saved(m.T.astype(">f8")), "frame_feats/obj.npy": saved(np.array([[{}]], dtype=object)),
             "frame_feats/cut.npy": saved(m)[:-1], "frame_feats/int.npy": saved(np.ones((2, 2), int)), "frame_feats/flat.npy": saved(m[0]),
             "frame_feats/none.npy": saved(m[:0]), "frame_feats/.gitignore": b"*", "frame_feats/x/a.npy": saved(m), "other/a.npy": saved(m)}
    folder = write_tables(spark, str(tmp_path), saved_files=list(files.items()))
    found = {}
    for r in imports.import_feature_files(spark, folder, f"{tmp_path}/store", f"{tmp_path}/rejects").orderBy("step").collect():
        found.setdefault((r.media_id, r.kind), []).append(r.vec)
    assert set(found) == {("a", "frame"), ("b", "frame"), ("a", "audio")}
    assert all(np.array_equal(np.array(rows, np.float32), m.astype(np.float32)) for rows in found.values())
    assert set(by_path(spark, tmp_path / "rejects")) == {f"frame_feats/{n}.npy" for n in ("obj", "cut", "int", "flat")}
    assert spark.read.parquet(f"{tmp_path}/store").count() == 15


def test_text_maps(spark, tmp_path):
    # Made-up recognizer output: quotes, braces, emoji, half a surrogate pair.
    texts = {"frame_0001.jpg": 'He said "{x}"\n\\', "b.JPG": "", "c": " é \U0001F600 "}
    files = {"ocr/v1.json": json.dumps(texts, indent=2).encode(), "ocr/V1.JSON": b"\xef\xbb\xbf" + json.dumps(texts, ensure_ascii=False).encode(),
             "ocr/v2.json": b'{"a": "1", "a": "2", "h": "\\ud83d"}', "ocr/v3.json": b'{"a": 1}', "ocr/v4.json": b'{"a": "1"', "ocr/v5.json": b"[]",
             "ocr/v6.json": b"{}", "ocr/v7.txt": b'{"a": "1"}'}
    folder = write_tables(spark, str(tmp_path), saved_files=list(files.items()))
    found = {}
    for r in imports.import_frame_texts(spark, folder, f"{tmp_path}/texts", f"{tmp_path}/rejects").collect():
        found.setdefault((r.path, r.media_id), {})[r.frame_file] = r.text
    assert found == {("ocr/v1.json", "v1"): texts, ("ocr/V1.JSON", "V1"): texts, ("ocr/v2.json", "v2"): {"a": "2", "h": "�"}}
    assert set(by_path(spark, tmp_path / "rejects")) == {"ocr/v3.json", "ocr/v4.json", "ocr/v5.json"}
    assert spark.read.parquet(f"{tmp_path}/texts").columns == ["media_id", "frame_file", "text"]


# ---------------------------------------------------------------- size of what is handled at once

def test_rows_of_small_files_travel_together():
    def parse(content):
        if content == b"bad":
            raise ValueError("unreadable")
        return [{"n": [len(content)], "data": [content]}]

    small = [(str(i), b"bad" if i == 7 else b"x" * i) for i in range(1_000)]
    parts = list(gathered_rows(small, parse, ["n", "data"]))
    assert len(parts) == 1 and parts[0]["path"].tolist() == [path for path, _ in small]
    assert parts[0].loc[7].tolist() == [None, None, "7", "unreadable"] and parts[0]["n"][8] == 8
    large = list(gathered_rows([("a", b"x" * PART_BYTES), ("b", b"y" * PART_BYTES), ("c", None)], parse, ["n", "data"]))
    assert [part["path"].tolist() for part in large] == [["a"], ["b"], ["c"]]


def test_few_large_files_are_in_memory_at_once(spark):
    files = spark.range(0, 40, 1, 1).selectExpr("cast(id as string) AS path", "cast(repeat('x', 1000000) AS binary) AS content")
    found = files.mapInPandas(lambda batches: (batch[["path"]].assign(n=len(batch)) for batch in batches), "path string, n long")
    assert found.agg({"n": "max"}).first()[0] <= 20


def test_each_image_is_decoded_once(spark, small_dir):
    plan = imports.frame_pixels(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInPandas") == 1
