"""Drift, data-quality and performance monitoring for binary classifiers on Apache Spark."""

from plumbline.spec import Feature, ModelSpec

__all__ = ["Feature", "ModelSpec"]
