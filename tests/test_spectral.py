"""Spectra and decompositions on synthetic series with known components (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tempora.operators import diagnostics as dg
from tempora.operators import spectral as sp


def frame(spark, values):
    start = dt.date(2000, 1, 1)
    rows = [("s", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series string, ts date, y double")


def test_fft_amplitudes_of_three_sinusoids(spark):
    x = np.arange(10000) / 100.0
    y = 4 * np.cos(2 * np.pi * 2 * x) + 1.5 * np.sin(2 * np.pi * 5 * x) - 9 * np.cos(2 * np.pi * 3 * x + 0.4)
    amp = {r["k"]: r["amplitude"] for r in sp.fft_spectrum(frame(spark, y), ["series"], "ts", "y")
           .filter("amplitude > 0.5").collect()}
    assert set(amp) == {200, 300, 500}
    assert abs(amp[200] - 4) < 1e-9 and abs(amp[300] - 9) < 1e-9 and abs(amp[500] - 1.5) < 1e-9


def test_decomposition_of_line_plus_weekly_pattern(spark):
    pattern = np.array([3, -1, 0, 2, -2, -1, -1.0])
    y = 0.5 * np.arange(70) + np.tile(pattern, 10)
    out = dg.seasonal_decompose(frame(spark, y), ["series"], "ts", "y").toPandas()
    resid = out["resid"].dropna().to_numpy()
    assert len(resid) == 64 and np.allclose(resid, 0, atol=1e-9)


def test_lowpass_keeps_slow_component(spark):
    n = 256
    t = np.arange(n)
    y = np.cos(2 * np.pi * 2 * t / n) + 0.3 * np.cos(2 * np.pi * 40 * t / n)
    out = sp.lowpass_values(y, 3).real
    assert np.allclose(out, np.cos(2 * np.pi * 2 * t / n), atol=1e-9)


def test_wavelet_scalogram_peaks_at_matching_scale():
    t = np.arange(128)
    x = np.cos(5 * t / 8.0)
    mag = sp.cwt_magnitude(x, np.arange(1, 33, dtype=float))
    assert int(np.argmax(mag[:, 64])) + 1 in (7, 8, 9)


def test_each_wavelet_peaks_at_the_scale_of_the_wave():
    for shape, centre in sp.WAVELETS.values():
        x = np.cos(2 * np.pi * centre * np.arange(256) / 10.0)
        mag = sp.cwt_magnitude(x, np.arange(4, 20, dtype=float), shape)
        assert abs(int(np.argmax(mag[:, 100:150].max(axis=1))) + 4 - 10) <= 1


@pytest.mark.parametrize("transform", [sp.wavelet_scalogram, sp.signal_spectrum])
def test_results_of_one_signal_are_passed_on_before_the_next(spark, monkeypatch, transform):
    signals = spark.createDataFrame([(k, [float(k + t) for t in range(16)]) for k in range(5)], "signal_id long, samples array<double>")
    monkeypatch.setattr(type(signals), "mapInPandas", lambda rows, function, schema: function)
    results = list(transform(signals, ["signal_id"], "samples")([signals.toPandas()]))
    assert [set(r["signal_id"]) for r in results] == [{k} for k in range(5)]
