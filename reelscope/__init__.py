"""reelscope: Spark-native highlight analytics over recorded gameplay video.

The package turns catalogued videos, labelled time ranges, per-frame image
vectors, recognized on-screen text and raw PCM audio into segment tables,
pooled features, trained classifiers, evaluation reports and highlight edit
lists.  Every operator takes and returns Spark DataFrames, so a whole flow
is one lazy plan that Catalyst optimizes and the cluster executes.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
