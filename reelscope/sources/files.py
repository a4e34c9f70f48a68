"""Rows from whole files that lie in a table (path, content): sheets, images, sound, arrays and JSON.

Every reader returns its rows with a null ``error``, and one row with ``path`` and ``error``
for each file that it could not read; :func:`accepted` and :func:`rejected` part the two.
"""

from __future__ import annotations

import io
import json
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.keys import base_name, drop_suffix

PART_ROWS = 4096      # rows that a reader hands over at once,
PART_BYTES = 4 << 20  # or fewer, when their pixels or samples take this much


def gathered_rows(files: Iterable[tuple[str, bytes | None]], parse: Callable[[bytes], Iterable[Mapping]],
                  names: list[str]) -> Iterator[pd.DataFrame]:
    """Rows of each file with its path and error, those of many small files together."""
    held = {name: [] for name in [*names, "path", "error"]}
    size = 0

    def add(path: str, rows: Mapping, error: str | None = None) -> int:
        before = len(held["path"])
        for name in names:
            held[name].extend(rows[name])
        n = len(held[names[0]]) - before
        held["path"].extend([path] * n)
        held["error"].extend([error] * n)
        return sum(len(value) for name in names for value in held[name][before:] if isinstance(value, bytes))

    def taken() -> pd.DataFrame:
        # As objects, so that whole numbers stay whole beside nulls.
        part = pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in held.items()})
        for values in held.values():
            values.clear()
        return part

    for path, content in files:
        try:
            for rows in parse(content or b""):
                size += add(path, rows)
                if len(held["path"]) >= PART_ROWS or size >= PART_BYTES:
                    yield taken()
                    size = 0
        except ValueError as problem:
            add(path, {name: [None] for name in names}, str(problem))
    yield taken()


def read_files(files: DataFrame, parse: Callable[[bytes], Iterable[Mapping]], columns: str) -> DataFrame:
    """Apply ``parse`` to the content of each file; a ValueError puts the file aside.

    ``parse`` gives columns of rows by name, as a data frame or as lists.
    """
    names = [column.split()[0] for column in columns.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from gathered_rows(zip(batch["path"], batch["content"]), parse, names)

    return files.select("path", "content").mapInPandas(run, f"path string, {columns}, error string")


def accepted(read: DataFrame) -> DataFrame:
    return read.where("error is null").drop("error")


def rejected(read: DataFrame) -> DataFrame:
    return read.where("error is not null").select("path", "error")


def file_text(content: bytes) -> str:
    """UTF-8 text without a byte order mark; UnicodeDecodeError, a ValueError, for anything else."""
    return content.decode("utf-8-sig")


# ---------------------------------------------------------------- label sheets

SHEET_COLUMNS = ("video_name", "start_time", "end_time", "label")
_FIELD = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\n]*?))(,|\r?\n|\Z)')


def sheet_records(text: str) -> Iterator[list[str]]:
    """Records of a CSV text; quoted fields may hold commas, line breaks and doubled quotes."""
    record, quoted = [], False
    for field in _FIELD.finditer(text):
        quoted |= field[1] is not None
        record.append(field[2] if field[1] is None else field[1].replace('""', '"'))
        if field[3] != ",":
            if quoted or record != [""]:
                yield record
            record, quoted = [], False


def parse_sheet(content: bytes) -> Iterator[pd.DataFrame]:
    records = sheet_records(file_text(content))
    header = next(records, [])
    missing = [name for name in SHEET_COLUMNS if name not in header]
    if missing:
        raise ValueError(f"no column {', '.join(missing)}")
    places = [header.index(name) for name in SHEET_COLUMNS]

    def parts() -> Iterator[pd.DataFrame]:
        rows = []
        for number, record in enumerate(records, 1):
            rows.append((number, *[record[i] or None if i < len(record) else None for i in places]))
            if len(rows) == PART_ROWS:
                yield pd.DataFrame(rows, columns=["row_no", *SHEET_COLUMNS])
                rows = []
        yield pd.DataFrame(rows, columns=["row_no", *SHEET_COLUMNS])
    return parts()


def read_label_sheets(files: DataFrame) -> DataFrame:
    """Labelled ranges from CSV sheets, with the number of each record after the header.

    Columns are found by name, so sheets may order them as they like and have others.
    """
    return read_files(files, parse_sheet, "row_no long, video_name string, start_time string, end_time string, label string")


# ---------------------------------------------------------------- images

PNG_START = b"\x89PNG\r\n\x1a\n"
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}  # samples per pixel of each colour type
# First column, first row, column step and row step of each pass of an interlaced image.
PNG_PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def png_sections(content: bytes) -> dict[bytes, bytes]:
    """Sections by name, those of one name joined; the file must be whole."""
    if not content.startswith(PNG_START):
        raise ValueError("not a PNG file")
    found, at = {}, len(PNG_START)
    while b"IEND" not in found:
        if at + 12 > len(content):
            raise ValueError("the file is cut off")
        size, name = struct.unpack_from(">I4s", content, at)
        body, check = content[at + 8:at + 8 + size], content[at + 8 + size:at + 12 + size]
        if len(check) < 4:
            raise ValueError("the file is cut off")
        if zlib.crc32(name + body) != int.from_bytes(check):
            raise ValueError("a section is damaged")
        found[name] = found.get(name, b"") + body
        at += 12 + size
    return found


def restore_line(kind: int, line: np.ndarray, above: np.ndarray, step: int) -> np.ndarray:
    """Undo the prediction of one image line; ``step`` is the distance to the pixel on the left."""
    if kind == 0:
        return line
    if kind == 1:
        padded = np.pad(line, (0, -len(line) % step)).reshape(-1, step)
        return np.cumsum(padded, axis=0, dtype=np.uint8).ravel()[:len(line)]
    if kind == 2:
        return line + above
    if kind not in (3, 4):
        raise ValueError("unknown line filter")
    left, up, out = [0] * step, above.tolist(), line.tolist()
    corner = [0] * step + up
    values = left + out
    for i, over in enumerate(up):
        a, c = values[i], corner[i]
        if kind == 3:
            guess = (a + over) // 2
        else:
            to_a, to_b, to_c = abs(over - c), abs(a - c), abs(a + over - 2 * c)
            guess = a if to_a <= to_b and to_a <= to_c else over if to_b <= to_c else c
        values[i + step] = (values[i + step] + guess) & 255
    return np.array(values[step:], dtype=np.uint8)


def decode_png(content: bytes) -> np.ndarray:
    """The image as height x width x 3 bytes: grey repeated, transparency dropped, 16 bits cut to 8."""
    sections = png_sections(content)
    if len(sections.get(b"IHDR", b"")) != 13:
        raise ValueError("no header")
    width, height, depth, colour, _, _, interlaced = struct.unpack(">IIBBBBB", sections[b"IHDR"])
    if colour not in PNG_CHANNELS or depth not in (1, 2, 4, 8, 16) or not width or not height:
        raise ValueError("unknown kind of image")
    channels = PNG_CHANNELS[colour]
    try:
        data = np.frombuffer(zlib.decompress(sections.get(b"IDAT", b"")), dtype=np.uint8)
    except zlib.error as problem:
        raise ValueError(f"damaged pixels: {problem}") from problem
    samples, at = np.zeros((height, width, channels), dtype=np.uint8), 0
    for left, top, right, down in PNG_PASSES if interlaced else [(0, 0, 1, 1)]:
        cols, rows = len(range(left, width, right)), len(range(top, height, down))
        size = (cols * channels * depth + 7) // 8
        above = np.zeros(size, dtype=np.uint8)
        for row in range(rows if cols else 0):
            if at + 1 + size > len(data):
                raise ValueError("pixels are missing")
            above = restore_line(int(data[at]), data[at + 1:at + 1 + size], above, max(1, channels * depth // 8))
            at += 1 + size
            if depth < 8:
                bits = np.unpackbits(above).reshape(-1, depth)
                values = np.packbits(bits, axis=1).ravel() >> (8 - depth)
            else:
                values = above[::depth // 8]
            samples[top + row * down, left::right] = values[:cols * channels].reshape(cols, channels)
    if colour == 3:
        palette = np.frombuffer(sections.get(b"PLTE", b""), dtype=np.uint8).reshape(-1, 3)
        if samples.max() >= len(palette):
            raise ValueError("a colour is missing")
        return palette[samples[:, :, 0]]
    if depth < 8:
        samples = samples * np.uint8(255 // (2 ** depth - 1))
    return np.repeat(samples[:, :, :1], 3, axis=2) if channels < 3 else samples[:, :, :3]


def parse_image(content: bytes) -> list[dict[str, list]]:
    rgb = decode_png(content)
    return [{"height": [rgb.shape[0]], "width": [rgb.shape[1]], "rgb": [rgb.tobytes()]}]


def image_names(files: DataFrame) -> DataFrame:
    """Adds the video and frame file that each path of an image names."""
    return files.withColumns({"media_id": F.element_at(F.split("path", "/"), -2), "frame_file": base_name(F.col("path"))})


def read_images(files: DataFrame) -> DataFrame:
    """RGB pixels of PNG files in folders named after their video."""
    return image_names(read_files(files, parse_image, "height int, width int, rgb binary"))


# ---------------------------------------------------------------- sound

CHUNK_FRAMES = 4096


def parse_recording(content: bytes) -> Iterator[dict[str, list]]:
    """Chunks of 4096 sample frames of a WAV file with 16-bit samples."""
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        raise ValueError("not a WAV file")
    at, form = 12, None
    while True:
        if at + 8 > len(content):
            raise ValueError("the file ends before its samples")
        name, size = struct.unpack_from("<4sI", content, at)
        if name == b"data":
            break
        if name == b"fmt ":
            form = content[at + 8:at + 8 + size]
        at += 8 + size + size % 2
    if form is None or len(form) < 16:
        raise ValueError("no sample format")
    kind, channels, rate, _, _, bits = struct.unpack_from("<HHIIHH", form)
    if kind == 0xFFFE and len(form) >= 26:  # the extended form names the kind further on
        kind = int.from_bytes(form[24:26], "little")
    if kind != 1 or bits != 16 or not channels or not rate:
        raise ValueError("samples are not 16-bit PCM")
    frame = 2 * channels
    samples = memoryview(content)[at + 8:at + 8 + size]
    samples, step = samples[:len(samples) // frame * frame], CHUNK_FRAMES * frame
    return ({"chunk_idx": [i], "sample_rate": [rate], "channels": [channels], "first_sample": [i * CHUNK_FRAMES],
             "pcm": [bytes(samples[i * step:(i + 1) * step])]} for i in range(-(-len(samples) // step)))


def read_recordings(files: DataFrame) -> DataFrame:
    """WAV files as rows of the audio chunk table, plus their path."""
    read = read_files(files, parse_recording, "chunk_idx long, sample_rate int, channels int, first_sample long, pcm binary")
    return read.withColumn("media_id", drop_suffix(base_name(F.col("path"))))


# ---------------------------------------------------------------- feature matrices

def parse_matrix(content: bytes, time_axis: int) -> Iterator[pd.DataFrame]:
    """One row per time step of a stored matrix; arrays of objects are refused, never loaded."""
    try:
        matrix = np.lib.format.read_array(io.BytesIO(content), allow_pickle=False)
    except (ValueError, EOFError, SyntaxError, TypeError) as problem:
        raise ValueError(f"not a whole array file: {problem}") from problem
    if matrix.ndim != 2 or matrix.dtype.kind != "f" or matrix.dtype.itemsize not in (4, 8):
        raise ValueError("not a matrix of 32-bit or 64-bit floats")
    steps = matrix if time_axis == 0 else matrix.T
    with np.errstate(over="ignore"):
        steps = steps.astype(np.float32)
    return (pd.DataFrame({"step": np.arange(first, min(first + PART_ROWS, len(steps))), "vec": list(steps[first:first + PART_ROWS])})
            for first in range(0, len(steps), PART_ROWS))


def read_feature_files(files: DataFrame, folder: str, time_axis: int) -> DataFrame:
    """Feature matrices of whole videos from ``folder``, one row per time step."""
    own = files.where(F.col("path").rlike(rf"^{re.escape(folder)}/[^/]+\.npy\z"))
    read = read_files(own, lambda content: parse_matrix(content, time_axis), "step long, vec array<float>")
    return read.withColumn("media_id", drop_suffix(base_name(F.col("path"))))


# ---------------------------------------------------------------- recognized text

def parse_text_map(content: bytes) -> Iterator[pd.DataFrame]:
    texts = json.loads(file_text(content))
    if not isinstance(texts, dict) or not all(isinstance(text, str) for text in texts.values()):
        raise ValueError("not an object of texts")
    # Half a surrogate pair is no character and can't be stored.
    whole = [tuple(part.encode("utf-16", "surrogatepass").decode("utf-16", "replace") for part in pair) for pair in texts.items()]
    return (pd.DataFrame(whole[first:first + PART_ROWS], columns=["frame_file", "text"]) for first in range(0, len(whole), PART_ROWS))


def read_text_maps(files: DataFrame) -> DataFrame:
    """Text per frame from JSON objects (frame file name to text), one file per video."""
    return read_files(files, parse_text_map, "frame_file string, text string") \
        .withColumn("media_id", drop_suffix(base_name(F.col("path"))))
