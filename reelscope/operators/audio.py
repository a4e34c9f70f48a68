"""Audio jobs over PCM chunks: decoding, 16 kHz conforming, mel spectra,
decibels and cepstral means.

Audio arrives as fixed-size chunks of interleaved 16-bit PCM.  Every job
works chunk by chunk: a chunk travels with a short tail of its previous and
head of its next chunk (one shuffle keyed by video and chunk), which is all
the context a resampling kernel or a 2048-sample FFT frame needs.  Whole
recordings are never assembled in one row or one task.  Per-video or
per-segment results (sums, maxima, means) are Spark aggregates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from reelscope.functions.vectors import mean_vector
from reelscope.operators import dsp
from reelscope.session import materialize, task_slots

CHUNK_FRAMES = 4096
MARGIN_FRAMES = 2048     # neighbour context: FFT half-frame and resampler support
N_MELS_VIDEO = 64
N_MELS_MFCC = 128
N_MFCC = 20
TOP_DB = 80.0


def unique_chunks(audio: DataFrame) -> DataFrame:
    """Chunks once per (media_id, chunk_idx); equal keys are copies."""
    return audio.dropDuplicates(["media_id", "chunk_idx"])


_STATS_SCHEMA = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("chunk_idx", T.LongType()),
    T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("first_sample", T.LongType()),
    T.StructField("n_frames", T.LongType()),
    T.StructField("sumsq", T.DoubleType()),
    T.StructField("peak", T.DoubleType()),
])


def _chunk_stats(batches):
    for pdf in batches:
        n, sq, pk = [], [], []
        for pcm, ch in zip(pdf.pcm, pdf.channels):
            x = dsp.pcm16_to_mono(pcm, int(ch))
            n.append(x.size)
            sq.append(float(np.dot(x, x)))
            pk.append(float(np.abs(x).max()) if x.size else 0.0)
        yield pd.DataFrame({"media_id": pdf.media_id, "chunk_idx": pdf.chunk_idx,
                            "sample_rate": pdf.sample_rate, "channels": pdf.channels,
                            "first_sample": pdf.first_sample, "n_frames": n,
                            "sumsq": sq, "peak": pk})


def chunk_stats(audio: DataFrame) -> DataFrame:
    """Per chunk: frames, sum of squared mono values and peak (Python, Arrow)."""
    return (unique_chunks(audio)
            .select("media_id", "chunk_idx", "sample_rate", "channels", "first_sample", "pcm")
            .mapInPandas(_chunk_stats, _STATS_SCHEMA))


def decode_audio(audio: DataFrame) -> DataFrame:
    """Per video: length, lost frames, duration, peak and RMS of the mono signal."""
    s = chunk_stats(audio)
    agg = (s.groupBy("media_id")
           .agg(F.max("sample_rate").alias("sample_rate"), F.max("channels").alias("channels"),
                F.sum("n_frames").alias("n_frames"),
                F.max(F.col("first_sample") + F.col("n_frames")).alias("end_frame"),
                F.max("peak").alias("peak"), F.sum("sumsq").alias("_sq")))
    return agg.select(
        "media_id", "sample_rate", "channels", F.col("n_frames").cast("bigint").alias("n_frames"),
        F.col("end_frame").cast("bigint").alias("end_frame"),
        (F.col("end_frame") - F.col("n_frames")).cast("bigint").alias("missing_frames"),
        F.floor(F.col("end_frame") * 1000 / F.col("sample_rate")).cast("bigint").alias("duration_ms"),
        "peak",
        F.when(F.col("n_frames") > 0, F.sqrt(F.col("_sq") / F.col("n_frames"))).alias("rms"))


def chunk_grid(audio: DataFrame, chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """Every chunk position from 0 to the last, lost chunks as NULL pcm.

    Lost chunks are silence: the jobs treat a NULL pcm as zeros of the full
    chunk length, so sample positions after a gap stay right.
    """
    u = unique_chunks(audio)
    layout = (u.groupBy("media_id")
              .agg(F.max("sample_rate").alias("sample_rate"), F.max("channels").alias("channels"),
                   F.max("chunk_idx").alias("last_chunk")))
    grid = layout.select("media_id", "sample_rate", "channels", "last_chunk",
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last_chunk")))
                         .alias("chunk_idx"))
    return (grid.join(u.select("media_id", "chunk_idx", "pcm"), ["media_id", "chunk_idx"], "left")
            .withColumn("first_sample", F.col("chunk_idx") * chunk_frames))


def with_neighbours(grid: DataFrame, margin: int = MARGIN_FRAMES,
                    chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """Each chunk with the last ``margin`` frames before it and first after it.

    One shuffle: every chunk is sent to itself whole and to its two
    neighbours as a slice, then regrouped by (video, chunk); groups hold at
    most three rows.  A lost neighbour arrives as zeros.
    """
    silent = F.lit(None).cast("binary")
    pieces = grid.select(
        "media_id", "sample_rate", "channels", "last_chunk",
        F.explode(F.array(
            F.struct(F.col("chunk_idx").alias("target"), F.lit(0).alias("role"),
                     F.col("pcm").alias("data")),
            F.struct((F.col("chunk_idx") + 1).alias("target"), F.lit(-1).alias("role"),
                     F.when(F.col("pcm").isNotNull(), F.expr("substring(pcm, greatest(1, "
                            "length(pcm) - channels * 2 * %d + 1))" % margin))
                     .otherwise(silent).alias("data")),
            F.struct((F.col("chunk_idx") - 1).alias("target"), F.lit(1).alias("role"),
                     F.when(F.col("pcm").isNotNull(),
                            F.expr("substring(pcm, 1, channels * 2 * %d)" % margin))
                     .otherwise(silent).alias("data")),
        )).alias("p"))
    # The explicit partition count keeps the FFT and resampling work that
    # follows spread over all task slots (see task_slots).
    flat = (pieces.filter((F.col("p.target") >= 0) & (F.col("p.target") <= F.col("last_chunk")))
            .select("media_id", F.col("p.target").alias("chunk_idx"), "sample_rate", "channels",
                    "last_chunk", F.col("p.role").alias("role"), F.col("p.data").alias("data"))
            .repartition(task_slots(grid.sparkSession), "media_id", "chunk_idx"))
    grouped = (flat.groupBy("media_id", "chunk_idx")
               .agg(F.first("sample_rate").alias("sample_rate"),
                    F.first("channels").alias("channels"),
                    F.first("last_chunk").alias("last_chunk"),
                    F.max(F.when(F.col("role") == 0, F.col("data"))).alias("pcm"),
                    F.max(F.when(F.col("role") == -1, F.col("data"))).alias("prev_tail"),
                    F.max(F.when(F.col("role") == 1, F.col("data"))).alias("next_head")))
    return grouped.withColumn("first_sample", F.col("chunk_idx") * chunk_frames)


def _local_signal(pcm, prev_tail, next_head, channels, first_sample, chunk_frames, margin, is_first):
    """Mono floats around one chunk and the absolute index of their first sample."""
    cur = dsp.pcm16_to_mono(pcm, channels) if pcm is not None else np.zeros(chunk_frames)
    if prev_tail is not None:
        prev = dsp.pcm16_to_mono(prev_tail, channels)
    else:
        prev = np.zeros(0 if is_first else margin)
    nxt = dsp.pcm16_to_mono(next_head, channels) if next_head is not None else np.zeros(0)
    return np.concatenate([prev, cur, nxt]), first_sample - prev.size, cur.size


# ---------------------------------------------------------------- 16 kHz

_PIECE_SCHEMA = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("chunk_idx", T.LongType()),
    T.StructField("offset", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])


def _conform(batches, chunk_frames=CHUNK_FRAMES, margin=MARGIN_FRAMES, rate=dsp.TARGET_RATE):
    for pdf in batches:
        out_m, out_c, out_o, out_d = [], [], [], []
        for row in pdf.itertuples(index=False):
            sr, ch = int(row.sample_rate), int(row.channels)
            sig, base, n_cur = _local_signal(row.pcm, row.prev_tail, row.next_head, ch,
                                             int(row.first_sample), chunk_frames, margin,
                                             int(row.chunk_idx) == 0)
            a, b = int(row.first_sample), int(row.first_sample) + n_cur
            j0 = -(-a * rate // sr)
            j1 = -(-b * rate // sr)
            if j1 <= j0:
                continue
            j = np.arange(j0, j1, dtype=np.int64)
            y = dsp.resample_at(sig, base, j, sr, rate)
            q = dsp.quantize16(y)
            # Split at fixed 16 kHz chunk boundaries for the output layout.
            k0, k1 = j0 // chunk_frames, (j1 - 1) // chunk_frames
            for k in range(k0, k1 + 1):
                lo, hi = max(j0, k * chunk_frames), min(j1, (k + 1) * chunk_frames)
                out_m.append(row.media_id)
                out_c.append(k)
                out_o.append(lo - k * chunk_frames)
                out_d.append(q[lo - j0: hi - j0].tobytes())
        yield pd.DataFrame({"media_id": out_m, "chunk_idx": out_c, "offset": out_o, "data": out_d},
                           columns=["media_id", "chunk_idx", "offset", "data"])


def conform_audio_16k(audio: DataFrame) -> DataFrame:
    """Mono, 16 kHz, 16-bit chunks of 4096 samples, as an audio_chunks table.

    Channels are averaged, lost chunks become silence, and the signal is
    resampled band-limited (windowed sinc) and rounded to 16 bits.  The
    result has the same columns as the input, so every audio job can run on
    either.
    """
    nb = with_neighbours(chunk_grid(audio))
    pieces = nb.select("media_id", "chunk_idx", "sample_rate", "channels", "first_sample",
                       "pcm", "prev_tail", "next_head").mapInPandas(_conform, _PIECE_SCHEMA)
    merged = (pieces.groupBy("media_id", "chunk_idx")
              .agg(F.array_sort(F.collect_list(F.struct("offset", "data"))).alias("_p"))
              .select("media_id", "chunk_idx",
                      F.aggregate(F.col("_p"), F.lit(b"").cast("binary"),
                                  lambda acc, p: F.concat(acc, p["data"])).alias("pcm")))
    return merged.select("media_id", "chunk_idx", F.lit(dsp.TARGET_RATE).alias("sample_rate"),
                         F.lit(1).alias("channels"),
                         (F.col("chunk_idx") * CHUNK_FRAMES).alias("first_sample"), "pcm")


def conform_summary(conformed: DataFrame) -> DataFrame:
    """n_samples, RMS and peak of each conformed signal."""
    d = decode_audio(conformed)
    return d.select("media_id", F.col("end_frame").alias("n_samples"), "rms", "peak")


def write_conformed(conformed: DataFrame, path: str) -> None:
    """Store converted samples per video in chunks, clustered by video."""
    (conformed.repartition("media_id").sortWithinPartitions("media_id", "chunk_idx")
     .write.mode("overwrite").parquet(path))


# ---------------------------------------------------------------- spectra

_HOP_SCHEMA = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("hop_idx", T.LongType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def _hop_rows(batches, n_mels, as_db, chunk_frames=CHUNK_FRAMES, margin=MARGIN_FRAMES):
    """Spectra of the hops whose centre falls in each task row's chunk.

    Row fields: the chunk with neighbours, and the cut ``[lo, hi)`` in
    absolute samples with ``origin`` (hop 0's centre) and ``n_hops_total``.
    """
    for pdf in batches:
        out = {"media_id": [], "start_ms": [], "end_ms": [], "hop_idx": [], "values": []}
        for row in pdf.itertuples(index=False):
            sr, ch, k = int(row.sample_rate), int(row.channels), int(row.chunk_idx)
            lo, hi, origin = int(row.lo), int(row.hi), int(row.origin)
            t_max = int(row.n_hops_total) - 1
            c_lo = k * chunk_frames
            c_hi = c_lo + chunk_frames
            t_lo = max(0, -(-(c_lo - origin) // dsp.HOP))
            t_hi = t_max if k >= int(row.last_chunk) else min(t_max, (c_hi - 1 - origin) // dsp.HOP)
            if k == int(row.first_chunk):
                t_lo = 0
            if t_hi < t_lo:
                continue
            sig, base, _ = _local_signal(row.pcm, row.prev_tail, row.next_head, ch, c_lo,
                                         chunk_frames, margin, k == 0)
            t = np.arange(t_lo, t_hi + 1, dtype=np.int64)
            power = dsp.hop_power_spectra(sig, base, origin + dsp.HOP * t, lo, hi)
            mel = power @ dsp.mel_filters(sr, n_mels).T
            vals = dsp.power_db(mel) if as_db else mel
            out["media_id"].extend([row.media_id] * t.size)
            out["start_ms"].extend([row.start_ms] * t.size)
            out["end_ms"].extend([row.end_ms] * t.size)
            out["hop_idx"].extend(t.tolist())
            out["values"].extend(list(vals))
        yield pd.DataFrame(out, columns=list(out))


def _hop_tasks(neighbours: DataFrame, cuts: DataFrame) -> DataFrame:
    """Pair each cut ``[lo, hi)`` with the chunks holding its hop centres.

    ``cuts``: media_id, start_ms, end_ms, lo, hi (absolute samples, hi
    clipped to the signal's end) and ``_last``, the video's last chunk.
    Hop t is centred at ``lo + 512 t`` for
    t = 0 .. (hi - lo) DIV 512, and is computed by the chunk holding its
    centre (the last chunk also takes centres at the very end).
    """
    c = (cuts.withColumn("n_hops_total", F.floor((F.col("hi") - F.col("lo")) / dsp.HOP) + 1)
         .withColumn("origin", F.col("lo"))
         .withColumn("first_chunk", F.floor(F.col("lo") / CHUNK_FRAMES).cast("bigint")))
    c = (c.withColumn("chunk_idx", F.explode(F.sequence(
             F.col("first_chunk"),
             F.greatest(F.col("first_chunk"), F.least(
                 F.floor((F.col("origin") + dsp.HOP * (F.col("n_hops_total") - 1)) / CHUNK_FRAMES),
                 F.col("_last")).cast("bigint")))))
         .drop("_last")
         .repartition(task_slots(cuts.sparkSession), "media_id", "chunk_idx"))
    # Both sides now hash-partitioned alike: the join adds no exchange and the
    # spectra run in task_slots partitions.
    return c.join(neighbours, ["media_id", "chunk_idx"])


def _spectra(neighbours: DataFrame, cuts: DataFrame, n_mels: int, as_db: bool) -> DataFrame:
    tasks = _hop_tasks(neighbours, cuts).select(
        "media_id", "start_ms", "end_ms", "chunk_idx", "sample_rate", "channels", "pcm",
        "prev_tail", "next_head", "lo", "hi", "origin", "n_hops_total", "first_chunk",
        "last_chunk")
    return tasks.mapInPandas(lambda it: _hop_rows(it, n_mels, as_db), _HOP_SCHEMA)


def conformed_extent(audio: DataFrame, rate: int = dsp.TARGET_RATE) -> DataFrame:
    """Length and last chunk of each video's signal once converted to ``rate``.

    Computed from the stored chunk lengths alone (no decoding), so jobs that
    need the extent do not read the converted signal a second time.
    """
    end = F.max(F.col("first_sample") + F.length("pcm") / (2 * F.col("channels")))
    layout = unique_chunks(audio).groupBy("media_id").agg(
        F.max("sample_rate").alias("_sr"), end.cast("bigint").alias("_end"))
    hi = F.ceil(F.col("_end") * rate / F.col("_sr")).cast("bigint")
    return layout.select("media_id", hi.alias("hi"),
                         F.floor((hi - 1) / CHUNK_FRAMES).cast("bigint").alias("last_chunk"))


def mel_spectrogram(audio: DataFrame, conformed: DataFrame | None = None) -> DataFrame:
    """64-band mel power per 32 ms hop of each video's 16 kHz signal.

    ``conformed`` may be a stored output of :func:`conform_audio_16k`;
    otherwise the conversion runs as part of this plan, and its output is
    consumed exactly once.
    """
    if conformed is None:
        extent = conformed_extent(audio)
        conformed = conform_audio_16k(audio)
    else:
        extent = (conformed.groupBy("media_id")
                  .agg(F.max(F.col("first_sample") + F.length("pcm") / 2).cast("bigint").alias("hi"),
                       F.max("chunk_idx").alias("last_chunk")))
    # One row per video: adaptive execution broadcasts it when its measured
    # size allows, and otherwise joins by key with skew splitting.
    nb = with_neighbours(conformed.join(extent.select("media_id", "last_chunk"), "media_id"))
    cuts = extent.select("media_id", F.lit(None).cast("bigint").alias("start_ms"),
                         F.lit(None).cast("bigint").alias("end_ms"),
                         F.lit(0).cast("bigint").alias("lo"), "hi",
                         F.col("last_chunk").alias("_last"))
    hops = _spectra(nb, cuts, N_MELS_VIDEO, as_db=False)
    return hops.select("media_id", "hop_idx", (F.col("hop_idx") * 32).alias("t_ms"),
                       F.col("values").alias("mel"))


def log_mel_db(mel: DataFrame, materialized: bool = False) -> DataFrame:
    """Decibels relative to each video's loudest cell, floored 80 dB below.

    The spectrum is read twice (for the decibel reference level and for the
    transform), so unless ``materialized`` says it already is, it is
    computed once into the shared checkpoint folder first.
    """
    if not materialized:
        mel = materialize(mel)
    ref = mel.groupBy("media_id").agg(F.max(F.array_max("mel")).alias("_ref"))
    ref_db = 10.0 * F.log10(F.greatest(F.col("_ref"), F.lit(1e-10)))
    return (mel.join(ref, "media_id")
            .select("media_id", "hop_idx", "t_ms", F.transform(
                "mel", lambda s: F.greatest(10.0 * F.log10(F.greatest(s, F.lit(1e-10))) - ref_db,
                                            F.lit(-TOP_DB))).alias("db")))


def video_audio_means(db: DataFrame) -> DataFrame:
    """Mean decibel mel vector of each video over all its hops."""
    return db.groupBy("media_id").agg(F.count(F.lit(1)).alias("n_hops"),
                                      mean_vector(F.col("db")).alias("audio_vec"))


@pandas_udf(T.ArrayType(T.DoubleType()))
def _dct20(mean_db: pd.Series) -> pd.Series:
    """First 20 orthonormal DCT-II coefficients of 128-band vectors."""
    if mean_db.empty:
        return pd.Series([], dtype=object)
    m = np.stack(mean_db.to_numpy())
    return pd.Series(list(m @ dsp.dct_matrix(N_MFCC, m.shape[1]).T))


def segment_cuts(ranges: DataFrame, layout: DataFrame) -> DataFrame:
    """Sample bounds of time ranges: samples with start_ms <= i*1000/sr < end_ms.

    The end is clipped to the recording; ranges without a sample are dropped.
    """
    j = ranges.join(layout.select("media_id", "sample_rate", "end_frame", "_last"), "media_id")
    lo = F.floor((F.col("start_ms") * F.col("sample_rate") + 999) / 1000).cast("bigint")
    hi = F.least(F.floor((F.col("end_ms") * F.col("sample_rate") + 999) / 1000),
                 F.col("end_frame")).cast("bigint")
    return (j.select("media_id", "start_ms", "end_ms", F.greatest(lo, F.lit(0)).alias("lo"),
                     hi.alias("hi"), "_last")
            .filter(F.col("hi") > F.col("lo")))


def audio_layout(audio: DataFrame) -> DataFrame:
    """Per video with sound: sample rate, channels, length and last chunk."""
    return (audio.groupBy("media_id")
            .agg(F.max("sample_rate").alias("sample_rate"), F.max("channels").alias("channels"),
                 F.max(F.col("first_sample") + F.length("pcm") / (2 * F.col("channels"))).cast("bigint").alias("end_frame"),
                 F.max("chunk_idx").alias("_last")))


def chunks_for_cuts(audio: DataFrame, layout: DataFrame, cuts: DataFrame) -> DataFrame:
    """The chunks that cuts touch and one to each side, lost ones as NULL pcm."""
    chunk = lambda sample: F.floor(sample / CHUNK_FRAMES).cast("bigint")
    wanted = cuts.select("media_id", F.explode(F.sequence(
        F.greatest(chunk(F.col("lo")) - 1, F.lit(0)), F.least(chunk(F.col("hi") - 1) + 1, F.col("_last")))).alias("chunk_idx")).distinct()
    # Sound is picked before copies are dropped, so the rest is never shuffled for it.
    pcm = unique_chunks(audio.select("media_id", "chunk_idx", "pcm").join(wanted, ["media_id", "chunk_idx"], "left_semi"))
    return wanted.join(layout.select("media_id", "sample_rate", "channels", F.col("_last").alias("last_chunk")), "media_id") \
        .join(pcm, ["media_id", "chunk_idx"], "left").withColumn("first_sample", F.col("chunk_idx") * CHUNK_FRAMES)


def segment_mfcc_means(audio: DataFrame, ranges: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """20 MFCCs per hop of each range's own audio, averaged over its hops.

    The range is cut first (zero padding at its own edges), decibels are
    floored 80 dB below the range's loudest cell, and the DCT, being
    linear, is applied once to the mean floored spectrum.  Sound is read
    twice: for the recordings' ``layout``, unless given, and for the chunks in ranges.
    """
    if layout is None:
        layout = materialize(audio_layout(audio))
    cuts = materialize(segment_cuts(ranges.select("media_id", "start_ms", "end_ms").distinct(), layout))
    nb = with_neighbours(chunks_for_cuts(audio, layout, cuts))
    # Read twice below (segment peak, then the floor): computed once.
    hops = materialize(_spectra(nb, cuts, N_MELS_MFCC, as_db=True))
    keys = ["media_id", "start_ms", "end_ms"]
    peak = hops.groupBy(*keys).agg(F.max(F.array_max("values")).alias("_top"))
    floored = hops.join(peak, keys).select(*keys, F.transform(
        "values", lambda v: F.greatest(v, F.col("_top") - TOP_DB)).alias("db"))
    means = floored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_hops"),
                                       mean_vector(F.col("db")).alias("_m"))
    return means.select(*keys, "n_hops", _dct20(F.col("_m")).alias("mfcc"))
