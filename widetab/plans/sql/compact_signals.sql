-- recordings with NULL and NaN samples removed, order kept
SELECT id, list_filter(signal, lambda x: x IS NOT NULL AND NOT (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan'))) AS signal,
       CAST(len(list_filter(signal, lambda x: x IS NOT NULL AND NOT (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan')))) AS INTEGER) AS n_samples,
       len(list_filter(signal, lambda x: x IS NOT NULL AND NOT (isnan(x) OR CAST(x AS VARCHAR) IN ('nan', '-nan')))) / 300.0 AS seconds
FROM ecg_signals
