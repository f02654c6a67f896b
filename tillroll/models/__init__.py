"""Learned models over the consolidated sales: category classifier, forecast, segments, anomalies."""
