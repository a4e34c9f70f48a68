"""NumPy signal kernels run inside Spark tasks (Arrow batches).

These are the per-chunk numeric steps of the audio jobs: PCM decoding,
band-limited resampling, short-time power spectra, mel filter banks and
the DCT.  Spark does the partitioning, neighbour exchange and aggregation;
these functions only see one chunk and its two neighbours at a time.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

N_FFT = 2048
HOP = 512
PAD = N_FFT // 2          # zeros added at each end before framing
TARGET_RATE = 16_000
RESAMPLE_ZEROS = 24       # sinc zero crossings on each side of the kernel
KAISER_BETA = 8.6


def pcm16_to_mono(pcm: bytes | None, channels: int) -> np.ndarray:
    """Little-endian signed 16-bit interleaved samples to mono floats (v / 32768)."""
    if not pcm:
        return np.zeros(0, dtype=np.float64)
    a = np.frombuffer(pcm, dtype="<i2").astype(np.float64) / 32768.0
    frames = a.size // channels
    return a[: frames * channels].reshape(frames, channels).mean(axis=1)


def quantize16(x: np.ndarray) -> np.ndarray:
    """Round to 16-bit integers with clipping."""
    return np.clip(np.round(x * 32768.0), -32768, 32767).astype("<i2")


@lru_cache(maxsize=16)
def _polyphase(rate_in: int, rate_out: int) -> tuple[np.ndarray, int, int]:
    """Kaiser-windowed sinc taps for every fractional phase of one rate pair.

    Output sample ``j`` sits at input position ``j * rate_in / rate_out``;
    its fractional part takes only ``rate_out / gcd`` distinct values, so
    the taps are computed once per phase instead of once per sample.
    Returns (taps per phase, half width, gcd).
    """
    g = math.gcd(rate_in, rate_out)
    n_phase = rate_out // g
    cutoff = min(1.0, rate_out / rate_in)
    half = int(np.ceil(RESAMPLE_ZEROS / cutoff))
    frac = np.arange(n_phase) * g / rate_out
    t = frac[:, None] + (half - 1) - np.arange(2 * half)[None, :]
    arg = np.clip(t / (half + 1.0), -1.0, 1.0)
    window = np.i0(KAISER_BETA * np.sqrt(1.0 - arg * arg)) / np.i0(KAISER_BETA)
    return cutoff * np.sinc(cutoff * t) * window, half, g


def resample_at(signal: np.ndarray, base: int, out_idx: np.ndarray, rate_in: int,
                rate_out: int = TARGET_RATE) -> np.ndarray:
    """Band-limited values of output samples ``out_idx`` at ``rate_out``.

    ``signal[i]`` is input sample ``base + i``; samples outside it are zero.
    Kaiser-windowed sinc with its cut-off at the lower of the two Nyquist
    rates, so downsampling does not alias.  Equal rates copy samples.
    """
    out_idx = np.asarray(out_idx, dtype=np.int64)
    if rate_in == rate_out:
        local = out_idx - base
        ok = (local >= 0) & (local < signal.size)
        out = np.zeros(out_idx.size)
        out[ok] = signal[local[ok]]
        return out
    taps, half, g = _polyphase(rate_in, rate_out)
    scaled = out_idx * rate_in
    whole = scaled // rate_out                       # floor of the input position
    phase = (scaled % rate_out) // g
    k = (whole - half + 1)[:, None] + np.arange(2 * half)[None, :]
    local = k - base
    ok = (local >= 0) & (local < signal.size)
    if not signal.size:
        return np.zeros(out_idx.size)
    values = np.where(ok, signal[np.clip(local, 0, signal.size - 1)], 0.0)
    return np.einsum("ij,ij->i", values, taps[phase])


def mel_corners(sr: int, n_mels: int) -> np.ndarray:
    """Frequencies of ``n_mels + 2`` points evenly spaced in mel from 0 to ``sr / 2``.

    The scale is 3f/200 up to 1 kHz (15 mel) and 15 + 27 ln(f/1000) / ln 6.4 above.
    """
    top = sr / 2
    last = 0.015 * top if top <= 1000 else 15 + 27 * np.log(top / 1000) / np.log(6.4)
    mel = np.linspace(0, last, n_mels + 2)
    return np.where(mel <= 15, mel / 0.015, 1000 * 6.4 ** ((mel - 15) / 27))


@lru_cache(maxsize=32)
def mel_filters(sr: int, n_mels: int, n_fft: int = N_FFT) -> np.ndarray:
    """Triangular filters of area 1 over the FFT bins (n_mels x (n_fft/2 + 1))."""
    bins = np.arange(n_fft // 2 + 1) * sr / n_fft
    corners = mel_corners(sr, n_mels)
    return np.stack([np.interp(bins, corners[i:i + 3], [0, 2 / (corners[i + 2] - corners[i]), 0])
                     for i in range(n_mels)])


@lru_cache(maxsize=4)
def hann(n: int = N_FFT) -> np.ndarray:
    """Periodic Hann window."""
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(n) / n)


@lru_cache(maxsize=8)
def dct_matrix(n_out: int, n_in: int) -> np.ndarray:
    """Orthonormal DCT-II basis (n_out x n_in)."""
    k = np.arange(n_out)[:, None]
    n = np.arange(n_in)[None, :]
    m = np.cos(np.pi * k * (2 * n + 1) / (2.0 * n_in)) * np.sqrt(2.0 / n_in)
    m[0, :] *= 1.0 / np.sqrt(2.0)
    return m


def hop_power_spectra(signal: np.ndarray, base: int, centres: np.ndarray,
                      lo: int, hi: int) -> np.ndarray:
    """Power spectra of frames centred at ``centres`` (absolute sample numbers).

    A frame spans ``[c - 1024, c + 1024)``; samples outside ``[lo, hi)`` (the
    cut signal) or outside the provided ``signal`` are zero.
    """
    if centres.size == 0:
        return np.zeros((0, N_FFT // 2 + 1))
    pos = centres[:, None] - PAD + np.arange(N_FFT)[None, :]
    local = pos - base
    ok = (pos >= lo) & (pos < hi) & (local >= 0) & (local < signal.size)
    frames = np.where(ok, signal[np.clip(local, 0, max(signal.size - 1, 0))] if signal.size else 0.0, 0.0)
    spec = np.fft.rfft(frames * hann()[None, :], axis=1)
    return spec.real ** 2 + spec.imag ** 2


def power_db(s: np.ndarray) -> np.ndarray:
    return 10.0 * np.log10(np.maximum(s, 1e-10))
