"""Feature tables: segment and video features joined to labels, batching,
padding and class-balanced resampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.keys import seg_name, segment_key
from reelscope.functions.ranking import row_rank
from reelscope.functions.vectors import EMBEDDING_DIM, is_valid_vector, sum_vector, unique_frames, valid_frames
from reelscope.operators import audio as A
from reelscope.operators.annotations import label_index
from reelscope.operators.frames import segment_image_means, video_image_means
from reelscope.operators.text import segment_texts, tfidf_vectors, video_tfidf
from reelscope.session import materialize

SEGMENT_KEYS = ["media_id", "start_ms", "end_ms"]


def zero_vector(dim: int = 16):
    """A column holding ``dim`` zeros (built per call: columns need a session)."""
    return F.array_repeat(F.lit(0.0), dim)


def segment_features(ranges: DataFrame, frames: DataFrame, frame_text: DataFrame,
                     audio: DataFrame) -> DataFrame:
    """Per distinct range: mfcc (20), image mean (16), text, and text count.

    Only ranges that have audio, a valid frame and a text row survive: the
    three inner joins drop a range that misses any modality.
    """
    # A range without audio never survives, so only videos with audio are
    # cut: a semi-join with their distinct keys prunes frames and texts early.
    layout = materialize(A.audio_layout(audio))
    with_audio = layout.select("media_id")
    keys = materialize(ranges.select(*SEGMENT_KEYS).distinct().join(with_audio, "media_id", "left_semi"))
    frames = frames.join(with_audio, "media_id", "left_semi")
    frame_text = frame_text.join(with_audio, "media_id", "left_semi")
    mfcc = A.segment_mfcc_means(audio, keys, layout).select(*SEGMENT_KEYS, "mfcc")
    image = segment_image_means(keys, frames).select(*SEGMENT_KEYS, "image_vec")
    text = segment_texts(keys, frames, frame_text).filter(F.col("n_texts") > 0) \
        .select(*SEGMENT_KEYS, "ocr_text")
    return mfcc.join(image, SEGMENT_KEYS).join(text, SEGMENT_KEYS)


def segment_training_table(ok: DataFrame, frames: DataFrame, frame_text: DataFrame,
                           audio: DataFrame) -> DataFrame:
    """Valid annotations with their segment's features; duplicates stay."""
    feats = segment_features(ok, frames, frame_text, audio)
    return (ok.select("ann_id", *SEGMENT_KEYS, "label").join(feats, SEGMENT_KEYS)
            .select("ann_id", "media_id", "start_ms", "end_ms", "label",
                    F.concat("mfcc", "image_vec").alias("features"),
                    F.col("ocr_text").alias("text")))


def described_segments(videos: DataFrame, frames: DataFrame, frame_text: DataFrame, span: int) -> DataFrame:
    """Fixed segments of ``span`` ms that have valid frames and text, with their mean image vector.

    One pass over the frames yields each segment's mean, its text flag and, for videos
    whose length the catalogue lacks, the last frame's time.
    """
    texts = frame_text.select("media_id", "frame_file").distinct().withColumn("_text", F.lit(True))
    lengths = videos.select("media_id", "duration_ms")
    placed = unique_frames(frames.select("media_id", "frame_idx", "pts_ms", "frame_file", "embedding")) \
        .join(lengths, "media_id").where((F.col("pts_ms") >= 0) & (F.col("duration_ms").isNull() | (F.col("pts_ms") < F.col("duration_ms")))) \
        .join(texts, ["media_id", "frame_file"], "left")
    valid = is_valid_vector(F.col("embedding"))
    found = placed.groupBy("media_id", F.floor(F.col("pts_ms") / span).cast("bigint").alias("seg_idx")).agg(
        F.array(*[F.avg(F.when(valid, F.col("embedding")[i].cast("double"))) for i in range(EMBEDDING_DIM)]).alias("image_vec"),
        F.count("_text").alias("n_texts"), F.first("duration_ms").alias("duration_ms"), F.max("pts_ms").alias("last_ms"))
    # A window over a video's segments, not its frames.
    length = F.coalesce("duration_ms", F.max("last_ms").over(Window.partitionBy("media_id")) + 1)
    return found.withColumn("length_ms", length).where((F.col("n_texts") > 0) & F.col("image_vec")[0].isNotNull()).select(
        "media_id", seg_name(F.col("seg_idx")).alias("segment_id"), (F.col("seg_idx") * span).alias("start_ms"),
        F.least((F.col("seg_idx") + 1) * span, F.col("length_ms")).alias("end_ms"), "image_vec")


def inference_table(videos: DataFrame, frames: DataFrame, frame_text: DataFrame,
                    audio: DataFrame, seconds: int = 10) -> DataFrame:
    """Unlabelled fixed segments that have audio, valid frames and text.

    Frames and texts are read once, audio twice; text only tests existence.
    """
    if not 5 <= seconds <= 30:
        raise ValueError("segment length must be between 5 and 30 seconds")
    # Only videos with audio can qualify: prune every input to them first.
    layout = materialize(A.audio_layout(audio))
    videos, frames, frame_text = (t.join(layout.select("media_id"), "media_id", "left_semi") for t in (videos, frames, frame_text))
    segs = materialize(described_segments(videos, frames, frame_text, seconds * 1000))
    mfcc = A.segment_mfcc_means(audio, segs.select(*SEGMENT_KEYS), layout)
    return segs.join(mfcc, SEGMENT_KEYS).select(
        "media_id", "segment_id", "start_ms", "end_ms", F.concat("mfcc", "image_vec").alias("features"))


def wide_feature_export(training: DataFrame, n_mfcc: int = 20, n_image: int = 16) -> DataFrame:
    """One float column per coefficient and image value, per distinct segment."""
    seg = training.select(*SEGMENT_KEYS, "features").dropDuplicates(SEGMENT_KEYS)
    cols = ([F.col("features")[i].cast("float").alias(f"mfcc_{i}") for i in range(n_mfcc)]
            + [F.col("features")[n_mfcc + j].cast("float").alias(f"feat_{j}") for j in range(n_image)])
    return seg.select(*SEGMENT_KEYS, *cols)


def video_feature_table(ok: DataFrame, annotations: DataFrame, frames: DataFrame,
                        frame_text: DataFrame, audio: DataFrame, strict: bool = True,
                        vocab_size: int = 100, vocabulary: DataFrame | None = None) -> DataFrame:
    """Each valid annotation with its video's image mean, audio mean and text vector.

    Text is weighted by ``vocabulary``, such as that of a stored model; by default
    by one made from these annotations.

    With ``strict`` a valid annotation whose video lacks image or audio
    features fails the job, naming the annotation.
    """
    image = video_image_means(frames).select("media_id", "image_vec")
    db = A.log_mel_db(A.mel_spectrogram(audio))
    sound = A.video_audio_means(db).select("media_id", "audio_vec")
    text = tfidf_vectors(annotations, frame_text, vocab_size, vocabulary)
    idx = label_index(ok).select("label", "label_idx")
    rows = (ok.select("ann_id", "media_id", "label")
            .join(F.broadcast(idx), "label")
            .join(image, "media_id", "left").join(sound, "media_id", "left")
            .join(text, "ann_id"))
    missing = F.col("image_vec").isNull() | F.col("audio_vec").isNull()
    if strict:
        rows = rows.withColumn("image_vec", F.when(missing, F.raise_error(F.concat(
            F.lit("annotation "), F.col("ann_id").cast("string"),
            F.lit(" has no image or audio features for video "), F.col("media_id"))))
            .otherwise(F.col("image_vec")))
    else:
        rows = rows.filter(~missing)
    return rows.select("ann_id", "media_id", "label_idx",
                       F.concat("image_vec", "audio_vec", "vec").alias("features"))


def stored_audio_features(ok: DataFrame, segment_audio: DataFrame, frames: DataFrame) -> DataFrame:
    """Valid annotations with the coefficients kept for their segment and its mean image vector.

    Annotations without either are left out; repeats stay.
    """
    heard = ok.select("ann_id", *SEGMENT_KEYS, "label", segment_key(F.col("media_id"), F.col("start_time")).alias("segment_id")) \
        .join(segment_audio, "segment_id")
    seen = segment_image_means(heard, frames).select(*SEGMENT_KEYS, "image_vec")
    return heard.join(seen, SEGMENT_KEYS).select(
        "ann_id", "media_id", "label", F.concat(F.col("mfcc").cast("array<double>"), "image_vec").alias("features"))


def video_folds(rows: DataFrame, folds: int, seed: int = 0) -> DataFrame:
    """``fold`` 0 to ``folds`` - 1 per video, dealt in turn in a random order, so that none is empty if videos suffice."""
    drawn = rows.select("media_id").distinct().withColumn("draw", F.struct(F.xxhash64("media_id", F.lit(seed)), "media_id"))
    return row_rank(drawn, "draw").select("media_id", (F.col("rank") % folds).alias("fold"))


def stored_video_features(media: DataFrame, frames: DataFrame, video_audio: DataFrame, frame_text: DataFrame,
                          vocabulary: DataFrame) -> DataFrame:
    """Features of the given videos (media_id) for a stored model: image mean, audio levels, weighted terms.

    Terms are counted in the video's text and weighted by the stored ``vocabulary``, so a
    video's features don't depend on others.  Videos without valid frames or audio are left
    out; one without text has zeros for its terms.
    """
    heard = media.select("media_id").distinct().join(video_audio, "media_id")
    names = heard.select("media_id")
    seen = video_image_means(frames.join(names, "media_id", "left_semi")).select("media_id", "image_vec")
    n_terms = vocabulary.count()
    said = video_tfidf(frame_text.join(names, "media_id", "left_semi"), vocabulary, n_terms)
    return heard.join(seen, "media_id").join(said, "media_id", "left").select("media_id", F.concat(
        "image_vec", F.col("mel_db").cast("array<double>"), F.coalesce("vec", zero_vector(n_terms))).alias("features"))


def balanced_resample(weights: DataFrame, seed: int = 0, n_buckets: int = 64) -> DataFrame:
    """Exactly N draws with replacement, probability proportional to weight.

    With balanced weights every class is equally likely and rows within a
    class are equally likely, so draw d picks a class and a rank in it by
    hashing (seed, d).  Ranks within a class are built per hash bucket plus
    the bucket's offset, so no window ever spans a whole class.
    """
    spark = weights.sparkSession
    rows = weights.select("ann_id", "label", "label_idx")
    bucketed = rows.withColumn("_b", F.pmod(F.xxhash64("ann_id", F.lit(seed)), F.lit(n_buckets)))
    local = bucketed.withColumn("_r", F.row_number().over(
        Window.partitionBy("label_idx", "_b").orderBy("ann_id")) - 1)
    counts = bucketed.groupBy("label_idx", "_b").agg(F.count(F.lit(1)).alias("_n"))
    # K * n_buckets rows: small, so the per-class window runs on counts only.
    offsets = counts.select("label_idx", "_b", F.coalesce(F.sum("_n").over(
        Window.partitionBy("label_idx").orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    ranked = (local.join(F.broadcast(offsets), ["label_idx", "_b"])
              .select("ann_id", "label", "label_idx", (F.col("_off") + F.col("_r")).alias("_rank")))
    sizes = counts.groupBy("label_idx").agg(F.sum("_n").alias("_nc"))
    classes = sizes.select("label_idx", (F.row_number().over(Window.orderBy("label_idx")) - 1)
                           .alias("_cpos"), "_nc")
    n_rows = rows.count()
    n_classes = classes.count()
    if n_rows == 0:
        return spark.createDataFrame([], "draw bigint, ann_id bigint, label string")
    draws = (spark.range(n_rows).withColumnRenamed("id", "draw")
             .withColumn("_cpos", F.pmod(F.xxhash64(F.lit(seed), F.col("draw"), F.lit("class")),
                                         F.lit(n_classes)))
             .join(F.broadcast(classes), "_cpos")
             .withColumn("_rank", F.pmod(F.xxhash64(F.lit(seed), F.col("draw"), F.lit("row")),
                                         F.col("_nc"))))
    return (draws.join(ranked, ["label_idx", "_rank"])
            .select("draw", "ann_id", "label"))


def assign_batches(ok: DataFrame, batch_size: int = 8) -> DataFrame:
    """Batches of ``batch_size`` in ann_id order; only the last may be short."""
    ranked = row_rank(ok.select("ann_id"), "ann_id", name="_r")
    return ranked.select("ann_id", F.floor(F.col("_r") / batch_size).cast("bigint").alias("batch_id"),
                         (F.col("_r") % batch_size).cast("bigint").alias("slot"))


def _video_frame_sums(frames: DataFrame) -> DataFrame:
    return (valid_frames(frames).groupBy("media_id")
            .agg(F.count(F.lit(1)).alias("n_real"), sum_vector(F.col("embedding")).alias("_sum")))


def pad_batches(ok: DataFrame, frames: DataFrame, batch_size: int = 8) -> DataFrame:
    """Sequence lengths of each batch row, padded to the batch's longest."""
    b = assign_batches(ok, batch_size).join(ok.select("ann_id", "media_id"), "ann_id")
    lens = _video_frame_sums(frames).select("media_id", "n_real")
    rows = b.join(lens, "media_id", "left").withColumn(
        "n_real", F.coalesce(F.col("n_real"), F.lit(0)).cast("bigint"))
    longest = rows.groupBy("batch_id").agg(F.max("n_real").alias("padded_len"))
    return (rows.join(longest, "batch_id")
            .select("ann_id", "batch_id", "n_real", "padded_len",
                    (F.col("padded_len") - F.col("n_real")).alias("n_pad")))


def pad_sequence(seq, padded_len, dim: int = 16):
    """Column expression: the sequence followed by zero vectors up to padded_len."""
    zero = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return F.concat(seq, F.array_repeat(zero, (padded_len - F.size(seq)).cast("int")))


def padded_mean_pool(ok: DataFrame, frames: DataFrame, batch_size: int = 8) -> DataFrame:
    """Sum of a row's video embeddings divided by its batch's longest length.

    This reproduces a mean taken over zero-padded batch tensors without
    materializing the padding.
    """
    lens = pad_batches(ok, frames, batch_size).join(ok.select("ann_id", "media_id"), "ann_id")
    sums = _video_frame_sums(frames).select("media_id", "_sum")
    return (lens.join(sums, "media_id", "left")
            .select("ann_id", "batch_id", "padded_len",
                    F.when((F.col("padded_len") == 0) | F.col("_sum").isNull(), zero_vector())
                    .otherwise(F.transform("_sum", lambda v: v / F.col("padded_len")))
                    .alias("image_vec")))
