"""Audio jobs against a direct NumPy computation on small made-up signals.

The expected values here are computed from the formulas (Slaney mel scale,
periodic Hann window, centred frames, orthonormal DCT-II) with plain NumPy
over the whole signal at once, while the jobs work chunk by chunk on
executors; agreement also shows that chunk edges do not leak.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelscope.plans import catalog, media
from tables import annotation, video, write_tables

CHUNK = 4096


def _pcm(frames: np.ndarray) -> bytes:
    return np.clip(np.round(frames * 32768), -32768, 32767).astype("<i2").tobytes()


def _signal(sr: int, seconds: float, freq: float, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    t = np.arange(int(sr * seconds)) / sr
    return 0.4 * np.sin(2 * np.pi * freq * t) + 0.05 * rng.standard_normal(t.size)


def _chunks(media_id, sr, channels, mono, lost=()):
    """Chunks of 4096 frames; channels get the signal and a scaled copy."""
    frames = np.stack([mono * (1.0 - 0.3 * c) for c in range(channels)], axis=1)
    rows = []
    for k in range(math.ceil(len(mono) / CHUNK)):
        if k in lost:
            continue
        part = frames[k * CHUNK:(k + 1) * CHUNK]
        rows.append((media_id, k, sr, channels, k * CHUNK, _pcm(part.reshape(-1))))
    return rows


def _decoded(rows):
    """Mono float signal of chunk rows, lost chunks as zeros, and a presence mask."""
    end = max(r[4] + len(r[5]) // (2 * r[3]) for r in rows)
    sig = np.zeros(end)
    present = np.zeros(end, dtype=bool)
    for _, _, _, ch, first, pcm in rows:
        x = np.frombuffer(pcm, "<i2").astype(np.float64).reshape(-1, ch).mean(axis=1) / 32768
        sig[first:first + x.size] = x
        present[first:first + x.size] = True
    return sig, present


def _mel_hz(m):
    m = np.asarray(m, dtype=np.float64)
    return np.where(m < 15, m * 200 / 3, 1000 * np.exp((m - 15) * math.log(6.4) / 27))


def _hz_mel(f):
    f = np.asarray(f, dtype=np.float64)
    return np.where(f < 1000, 3 * f / 200, 15 + 27 * np.log(np.maximum(f, 1e-9) / 1000) / math.log(6.4))


def _bank(sr, n_mels, n_fft=2048):
    bins = np.linspace(0, sr / 2, n_fft // 2 + 1)
    edges = _mel_hz(np.linspace(_hz_mel(0.0), _hz_mel(sr / 2), n_mels + 2))
    bank = np.zeros((n_mels, bins.size))
    for i in range(n_mels):
        lo, mid, hi = edges[i], edges[i + 1], edges[i + 2]
        rise = (bins - lo) / (mid - lo)
        fall = (hi - bins) / (hi - mid)
        bank[i] = np.maximum(0, np.minimum(rise, fall)) * 2 / (hi - lo)
    return bank


def _power(x):
    padded = np.concatenate([np.zeros(1024), x, np.zeros(1024)])
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(2048) / 2048)
    hops = len(x) // 512 + 1
    frames = np.stack([padded[512 * t:512 * t + 2048] for t in range(hops)])
    return np.abs(np.fft.rfft(frames * window, axis=1)) ** 2


def _db(s):
    return 10 * np.log10(np.maximum(s, 1e-10))


def _dct_ortho(n_out, n_in):
    k = np.arange(n_out)[:, None]
    n = np.arange(n_in)[None, :]
    m = np.cos(np.pi * k * (2 * n + 1) / (2 * n_in)) * math.sqrt(2 / n_in)
    m[0] /= math.sqrt(2)
    return m


@pytest.fixture(scope="module")
def audio_case(spark, tmp_path_factory):
    clip16 = _signal(16000, 1.6, 440.0, 1)          # 25600 frames: 7 chunks, last short
    clip8 = _signal(8000, 1.9, 300.0, 2)            # stereo, 8 kHz
    silent = np.zeros(5000)
    chunks = (_chunks("clip16", 16000, 1, clip16, lost={2})
              + _chunks("clip8", 8000, 2, clip8)
              + _chunks("quiet", 16000, 1, silent))
    chunks.append(chunks[0])  # a re-delivered copy of a chunk
    videos = [video("clip16", duration_ms=1600), video("clip8", duration_ms=1900),
              video("quiet", duration_ms=400)]
    anns = [annotation(1, "clip16.webm", "0:00:00", "0:00:01", "ACE"),
            annotation(2, "clip8.webm", "0:00:00", "0:00:01", "Clutch"),
            annotation(3, "clip8.webm", "0:00:01", "0:00:02", "ACE"),   # runs past the end
            annotation(4, "clip16.webm", "0:00:00", "0:00:01", "ACE")]  # repeat of 1
    folder = write_tables(spark, str(tmp_path_factory.mktemp("audio")), videos=videos,
                          annotations=anns, audio_chunks=chunks)
    return folder, chunks


def _rows_of(chunks, media_id):
    seen = {}
    for r in chunks:
        if r[0] == media_id:
            seen[r[1]] = r
    return [seen[k] for k in sorted(seen)]


def test_decode_audio(spark, audio_case):
    folder, chunks = audio_case
    got = {r.media_id: r for r in media.decode_audio(spark, folder).collect()}
    assert set(got) == {"clip16", "clip8", "quiet"}
    for mid, r in got.items():
        rows = _rows_of(chunks, mid)
        sig, present = _decoded(rows)
        assert r.n_frames == present.sum()
        assert r.end_frame == sig.size
        assert r.missing_frames == sig.size - present.sum()
        assert r.duration_ms == (sig.size * 1000) // rows[0][2]
        assert r.peak == pytest.approx(np.abs(sig[present]).max(), abs=1e-12)
        assert r.rms == pytest.approx(math.sqrt(np.mean(sig[present] ** 2)), rel=1e-9, abs=1e-12)


def test_mel_spectrogram_and_decibels(spark, audio_case):
    folder, chunks = audio_case
    sig, _ = _decoded(_rows_of(chunks, "clip16"))   # 16 kHz mono passes through unchanged
    expected = _power(sig) @ _bank(16000, 64).T
    mel = {r.hop_idx: r for r in media.mel_spectrogram(spark, folder)
           .filter("media_id = 'clip16'").collect()}
    assert sorted(mel) == list(range(expected.shape[0]))
    for t, r in mel.items():
        assert r.t_ms == 32 * t
        np.testing.assert_allclose(r.mel, expected[t], rtol=1e-6, atol=1e-9)
    db = _db(expected) - _db(expected.max())
    db = np.maximum(db, db.max() - 80)
    got = {r.hop_idx: r.db for r in media.log_mel_db(spark, folder)
           .filter("media_id = 'clip16'").collect()}
    for t, row in got.items():
        np.testing.assert_allclose(row, db[t], atol=1e-6)
    means = {r.media_id: r for r in media.video_audio_means(spark, folder).collect()}
    np.testing.assert_allclose(means["clip16"].audio_vec, db.mean(axis=0), atol=1e-6)
    assert means["clip16"].n_hops == expected.shape[0]


def test_silence_gives_zero_decibels(spark, audio_case):
    folder, _ = audio_case
    rows = media.log_mel_db(spark, folder).filter("media_id = 'quiet'").collect()
    assert rows and all(v == 0.0 for r in rows for v in r.db)


def test_segment_mfcc_means(spark, audio_case):
    folder, chunks = audio_case
    got = {(r.media_id, r.start_ms, r.end_ms): r
           for r in media.segment_mfcc_means(spark, folder).collect()}
    # Distinct ranges only: the repeated annotation adds no row.
    assert set(got) == {("clip16", 0, 1000), ("clip8", 0, 1000), ("clip8", 1000, 2000)}
    dct = _dct_ortho(20, 128)
    for (mid, start, end), r in got.items():
        rows = _rows_of(chunks, mid)
        sr = rows[0][2]
        sig, _ = _decoded(rows)
        lo = math.ceil(start * sr / 1000)
        hi = min(math.ceil(end * sr / 1000), sig.size)
        db = _db(_power(sig[lo:hi]) @ _bank(sr, 128).T)
        db = np.maximum(db, db.max() - 80)
        expected = (db @ dct.T).mean(axis=0)
        assert r.n_hops == db.shape[0]
        np.testing.assert_allclose(r.mfcc, expected, rtol=1e-3, atol=1e-3)


def test_conform_to_16k(spark, audio_case):
    folder, chunks = audio_case
    got = {r.media_id: r for r in media.conform_audio_16k(spark, folder).collect()}
    # 16 kHz mono is unchanged apart from lost chunks becoming silence.
    sig16, _ = _decoded(_rows_of(chunks, "clip16"))
    assert got["clip16"].n_samples == sig16.size
    assert got["clip16"].rms == pytest.approx(math.sqrt(np.mean(sig16 ** 2)), rel=1e-9)
    assert got["clip16"].peak == pytest.approx(np.abs(sig16).max(), rel=1e-9)
    # 8 kHz stereo: ideal band-limited upsampling by two through the spectrum.
    sig8, _ = _decoded(_rows_of(chunks, "clip8"))
    n_out = math.ceil(sig8.size * 16000 / 8000)
    assert abs(got["clip8"].n_samples - n_out) <= 1
    ideal = np.fft.irfft(np.fft.rfft(sig8), n=2 * sig8.size) * 2
    assert got["clip8"].rms == pytest.approx(math.sqrt(np.mean(ideal ** 2)), rel=0.02)
    assert got["clip8"].peak == pytest.approx(np.abs(ideal).max(), rel=0.02)


def test_conformed_chunks_round_trip(spark, audio_case, tmp_path):
    folder, _ = audio_case
    out = str(tmp_path / "conformed")
    written = {r.media_id: r for r in media.conform_audio_16k(spark, folder, out_path=out).collect()}
    direct = {r.media_id: r for r in media.conform_audio_16k(spark, folder).collect()}
    assert written == direct


def test_timeline_uses_decoded_length(spark, audio_case):
    folder, _ = audio_case
    rows = {r.media_id: r for r in catalog.timeline_validation(spark, folder).collect()}
    assert rows["clip16"].audio_ms == 1600
    assert rows["clip16"].missing_frames is True


def test_python_stages_keep_an_explicit_partition_count(spark, audio_case):
    # Adaptive execution never merges an explicit-count repartition, so the
    # FFT work stays spread over all task slots however small the input is.
    plan = media.mel_spectrogram(spark, audio_case[0])._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "MapInPandas" in plan
