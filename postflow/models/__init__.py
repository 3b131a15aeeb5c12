"""Modeling jobs on stored posts: classification, recommendation, forecasting and clustering."""
