"""Recognized on-screen text: cleaning, per-video and per-segment text,
TF-IDF features and keyword moments.

Term statistics are computed per video from the frame texts and then
weighted by how many annotation rows share that video, so a long video
text is tokenized once rather than once per annotation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions.keys import video_stem
from reelscope.functions.text import clean_text, terms
from reelscope.operators.timeline import range_join

DEFAULT_VOCAB_SIZE = 100
ROWS_PER_TEXT = 256  # annotations of one video that share a copy of its text

# Highlight event words that commentators and scoreboards print on screen:
# an ace, a clutch, and double, triple and quadruple kills.
HIGHLIGHT_KEYWORDS = ("ace", "clutch", "x2", "x3", "x4")


def clean_frame_text(frame_text: DataFrame) -> DataFrame:
    """Stripped text per frame ('' for NULL) and a blank flag."""
    cleaned = clean_text(F.col("text"))
    return frame_text.select("media_id", "frame_file", cleaned.alias("text"),
                             (cleaned == "").alias("blank"))


def video_text(frame_text: DataFrame) -> DataFrame:
    """Non-blank stripped frame texts of each video, in frame-file order."""
    c = clean_frame_text(frame_text)
    return (c.groupBy("media_id")
            .agg(F.array_sort(F.collect_list(
                F.when(~F.col("blank"), F.struct("frame_file", "text")))).alias("_t"))
            .select("media_id", F.size("_t").cast("bigint").alias("n_texts"),
                    F.array_join(F.transform("_t", lambda s: s["text"]), " ").alias("text")))


def frame_text_maps(frame_text: DataFrame) -> DataFrame:
    """One map per video from frame file name to stripped text."""
    c = clean_frame_text(frame_text)
    return (c.groupBy("media_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("frame_file", "text"))).alias("texts"))
            .select("media_id", F.size("texts").cast("bigint").alias("n"), "texts"))


FRAME_TEXT_MAP_SCHEMA = T.StructType([
    T.StructField("media_id", T.StringType()),
    T.StructField("texts", T.MapType(T.StringType(), T.StringType())),
])


def write_frame_text_maps(maps: DataFrame, path: str) -> None:
    """One JSON object per video (JSON lines), keyed by media_id."""
    maps.select("media_id", "texts").write.mode("overwrite").json(path)


def read_frame_text_maps(spark, path: str) -> DataFrame:
    maps = spark.read.schema(FRAME_TEXT_MAP_SCHEMA).json(path)
    return maps.select("media_id", F.size("texts").cast("bigint").alias("n"), "texts")


def attach_text(annotations: DataFrame, frame_text: DataFrame) -> DataFrame:
    """Every annotation row with its video's joined text ('' when none).

    A long recording can have thousands of annotations and megabytes of text.  Its rows
    are dealt out ``ROWS_PER_TEXT`` at a time, each share with a copy of the text, so that
    no task has to write them all.
    """
    in_video = Window.partitionBy("_stem").orderBy("ann_id")
    a = annotations.withColumn("_stem", video_stem(F.col("video_name"))) \
        .withColumn("_share", F.floor((F.row_number().over(in_video) - 1) / ROWS_PER_TEXT))
    shares = a.groupBy("_stem").agg(F.max("_share").alias("_last"))
    vt = video_text(frame_text).select(F.col("media_id").alias("_stem"), F.col("text").alias("_vt")) \
        .join(shares, "_stem").select("_stem", F.explode(F.sequence(F.lit(0).cast("long"), "_last")).alias("_share"), "_vt")
    return (a.join(vt, ["_stem", "_share"], "left")
            .select("ann_id", "video_name", "start_time", "end_time", "label",
                    F.coalesce(F.col("_vt"), F.lit("")).alias("ocr_text")))


CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
               "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}

ATTACHED_SCHEMA = T.StructType([
    T.StructField("ann_id", T.LongType()),
    T.StructField("video_name", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("ocr_text", T.StringType()),
])


def write_attached_csv(attached: DataFrame, path: str) -> None:
    """CSV with header; quoted fields keep newlines, quotes and commas."""
    attached.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_attached_csv(spark, path: str) -> DataFrame:
    """Read :func:`write_attached_csv` output; a quoted empty text stays ''."""
    # An unquoted empty field is NULL and a quoted one (""), the empty text.
    # The null marker must differ from "" or both would read back as NULL.
    return (spark.read.schema(ATTACHED_SCHEMA).options(**CSV_OPTIONS)
            .option("emptyValue", "").option("nullValue", "\u0000").csv(path))


def segment_texts(ranges: DataFrame, frames: DataFrame, frame_text: DataFrame) -> DataFrame:
    """Per distinct range: its frames' raw texts in frame order and their count.

    A text belongs to a range when a frame row with the same media_id and
    frame_file has its pts_ms in the range.
    """
    segments = ranges.select("media_id", "start_ms", "end_ms").distinct()
    # Few frames lie in a range: copies are dropped among those only.
    placed = (frames.select("media_id", "frame_file", "frame_idx", "pts_ms")
              .join(frame_text.select("media_id", "frame_file",
                                      F.coalesce("text", F.lit("")).alias("text")),
                    ["media_id", "frame_file"]))
    texts = (range_join(segments, placed).dropDuplicates(["media_id", "start_ms", "end_ms", "frame_idx", "frame_file"])
             .groupBy("media_id", "start_ms", "end_ms")
             .agg(F.array_sort(F.collect_list(F.struct("frame_idx", "text"))).alias("_t")))
    return (segments.join(texts, ["media_id", "start_ms", "end_ms"], "left")
            .select("media_id", "start_ms", "end_ms",
                    F.coalesce(F.size("_t"), F.lit(0)).cast("bigint").alias("n_texts"),
                    F.coalesce(F.array_join(F.transform("_t", lambda s: s["text"]), ""),
                               F.lit("")).alias("ocr_text")))


def segment_text_concat(ok: DataFrame, frames: DataFrame, frame_text: DataFrame) -> DataFrame:
    """Raw text of each distinct valid range's frames, in frame order, unseparated."""
    return segment_texts(ok, frames, frame_text).select("media_id", "start_ms", "end_ms", "ocr_text")


# ---------------------------------------------------------------- TF-IDF

def _video_term_counts(frame_text: DataFrame) -> DataFrame:
    """(media_id, term, cnt): term counts of each video's cleaned text."""
    return (frame_text.select("media_id", F.explode(terms(clean_text(F.col("text")))).alias("term"))
            .groupBy("media_id", "term").agg(F.count(F.lit(1)).alias("cnt")))


def _docs_per_video(annotations: DataFrame) -> DataFrame:
    return (annotations.select(video_stem(F.col("video_name")).alias("media_id"))
            .groupBy("media_id").agg(F.count(F.lit(1)).alias("n_docs")))


def tfidf_vocabulary(annotations: DataFrame, frame_text: DataFrame,
                     size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The ``size`` most frequent terms over the annotation documents.

    One document per annotation row, holding its video's text.  Rows of the
    same video share a document text, so counts are computed per video and
    multiplied by its number of rows.  Ties at the limit go to the smaller
    term; the kept terms are indexed in code-point order.
    """
    docs = _docs_per_video(annotations)
    n_docs = annotations.agg(F.count(F.lit(1))).scalar()
    stats = (_video_term_counts(frame_text).join(docs, "media_id")
             .groupBy("term")
             .agg(F.sum(F.col("cnt") * F.col("n_docs")).alias("total_count"),
                  F.sum("n_docs").alias("df")))
    top = stats.orderBy(F.desc("total_count"), F.asc("term")).limit(size)
    # ``top`` has at most ``size`` rows: the global window is over the vocabulary.
    idx = Window.orderBy("term")
    return (top
            .select((F.row_number().over(idx) - 1).cast("bigint").alias("term_idx"), "term",
                    F.col("total_count").cast("bigint").alias("total_count"),
                    F.col("df").cast("bigint").alias("df"),
                    (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf")))


def video_tfidf(frame_text: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """(media_id, vec): normalized TF-IDF vector of each video's text."""
    vocab = F.broadcast(vocabulary.select("term", "term_idx", "idf"))
    weighted = (_video_term_counts(frame_text).join(vocab, "term")
                .select("media_id", "term_idx", (F.col("cnt") * F.col("idf")).alias("w")))
    per_video = (weighted.groupBy("media_id")
                 .agg(F.map_from_entries(F.collect_list(F.struct("term_idx", "w"))).alias("m"),
                      F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm")))
    return per_video.select("media_id", F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.lit(size - 1).cast("bigint")),
        lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)) / F.col("norm")).alias("vec"))


def tfidf_vectors(annotations: DataFrame, frame_text: DataFrame,
                  size: int = DEFAULT_VOCAB_SIZE, vocabulary: DataFrame | None = None) -> DataFrame:
    """Per annotation row, its video's TF-IDF vector over the vocabulary.

    The vector has one value per vocabulary term (``size`` zeros when the
    vocabulary is empty); rows whose video has no kept term get zeros.
    """
    if vocabulary is None:
        vocabulary = tfidf_vocabulary(annotations, frame_text, size)
    vocabulary = vocabulary.cache()
    width = vocabulary.count() or size
    per_video = video_tfidf(frame_text, vocabulary, width)
    zeros = F.array_repeat(F.lit(0.0), width)
    a = annotations.select("ann_id", video_stem(F.col("video_name")).alias("media_id"))
    return (a.join(per_video, "media_id", "left")
            .select("ann_id", F.coalesce(F.col("vec"), zeros).alias("vec")))


# ---------------------------------------------------------------- keywords

def ocr_keyword_moments(frame_text: DataFrame, frames: DataFrame,
                        keywords=HIGHLIGHT_KEYWORDS) -> DataFrame:
    """Frames whose text holds a highlight keyword as a whole term."""
    kw = F.array(*[F.lit(k) for k in keywords])
    hits = (frame_text
            .select("media_id", "frame_file",
                    F.filter(terms(clean_text(F.col("text"))),
                             lambda t: F.array_contains(kw, t)).alias("_hits"))
            .filter(F.size("_hits") > 0))
    times = (frames.select("media_id", "frame_file", "pts_ms")
             .groupBy("media_id", "frame_file").agg(F.min("pts_ms").alias("pts_ms")))
    return (hits.join(times, ["media_id", "frame_file"])
            .select("media_id", "frame_file", "pts_ms", F.col("_hits")[0].alias("keyword")))


def spike_plays(frame_text: DataFrame, frames: DataFrame, seconds: int = 45) -> DataFrame:
    """Plays around a planted spike, from the words ``planted`` and ``defused`` on screen.

    A play starts at a frame with the first word, unless it lies within the play before, and
    ends at the next frame with the second one, at most ``seconds`` later, or after that time.
    Only frames with these words are ordered.  A planting more than a play's length after
    the one before always starts a play, so plays are settled per run of close plantings.
    """
    limit = seconds * 1000
    said = frame_text.withColumn("said", terms(clean_text(F.col("text")))).select(
        "media_id", "frame_file", *[F.array_contains("said", word).alias(word) for word in ("planted", "defused")]).where("planted or defused")
    times = frames.select("media_id", "frame_file", "pts_ms").join(said.select("media_id", "frame_file"), ["media_id", "frame_file"], "left_semi") \
        .groupBy("media_id", "frame_file").agg(F.min("pts_ms").alias("start_ms"))
    order = Window.partitionBy("media_id").orderBy("start_ms")
    ended = F.min(F.when(F.col("defused"), F.col("start_ms"))).over(order.rangeBetween(1, limit))
    planted = said.join(times, ["media_id", "frame_file"]).withColumn("ended", ended).where("planted") \
        .select("media_id", "start_ms", F.coalesce("ended", F.col("start_ms") + limit).alias("end_ms"), F.col("ended").isNotNull().alias("defused")) \
        .distinct()
    apart = F.coalesce(F.col("start_ms") - F.lag("start_ms").over(order) > limit, F.lit(True))
    runs = planted.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order)) \
        .groupBy("media_id", "run").agg(F.array_sort(F.collect_list(F.struct("start_ms", "end_ms", "defused"))).alias("plantings"))
    plays = F.aggregate("plantings", F.slice("plantings", 1, 1), lambda kept, one: F.when(
        one["start_ms"] > F.element_at(kept, -1)["end_ms"], F.concat(kept, F.array(one))).otherwise(kept))
    return runs.select("media_id", F.inline(plays)).select(
        "media_id", F.row_number().over(order).cast("long").alias("play_no"), "start_ms", "end_ms", "defused")


def summarize_clips(clips: DataFrame, generator_factory: Callable[[], Callable[[dict], str]]) -> DataFrame:
    """A summary of each clip by a caller-supplied text generator, or the reason why there is none.

    ``generator_factory`` is called once per Python worker.  Its function gets one clip at a
    time (game, label, start_ms, end_ms and the text on screen).  A clip that it fails on, or
    answers with white space only, gets an error; the other clips are not affected.
    """
    given = ["game", "label", "start_ms", "end_ms", "ocr_text"]
    holder: dict = {}

    def answer(clip: dict) -> tuple[str | None, str | None]:
        try:
            text = str(holder["generate"](clip)).strip()
        except Exception as problem:
            return None, f"{type(problem).__name__}: {problem}"
        return (text, None) if text else (None, "empty answer")

    def run(batches):
        if "generate" not in holder:
            holder["generate"] = generator_factory()
        for pdf in batches:
            found = [answer(clip) for clip in pdf[given].to_dict("records")]
            yield pdf[["media_id", "start_ms", "end_ms", "label"]].assign(
                summary=[text for text, _ in found], error=[error for _, error in found])

    return clips.select("media_id", *given).mapInPandas(
        run, "media_id string, start_ms long, end_ms long, label string, summary string, error string")


def ocr_label_agreement(ok: DataFrame, moments: DataFrame) -> DataFrame:
    """Per label: valid segments, and those with a keyword moment inside."""
    rows = ok.select("ann_id", "media_id", "start_ms", "end_ms", "label")
    flagged = (range_join(rows.select("ann_id", "media_id", "start_ms", "end_ms"),
                          moments.select("media_id", "pts_ms"))
               .select("ann_id").distinct().withColumn("_hit", F.lit(1)))
    return (rows.join(flagged, "ann_id", "left").groupBy("label")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count("_hit").alias("n_with_keyword"))
            .withColumn("share", F.col("n_with_keyword") / F.col("n")))


def distinct_ocr_terms_by_game(frame_text: DataFrame, videos: DataFrame) -> DataFrame:
    """Exact distinct term count per game (a two-level aggregate, no sketch)."""
    t = (frame_text.join(videos.select("media_id", "game"), "media_id")
         .select("game", F.explode(terms(clean_text(F.col("text")))).alias("term")))
    return (t.groupBy("game", "term").agg(F.lit(1).alias("_one"))
            .groupBy("game").agg(F.count(F.lit(1)).alias("n_terms")))
