"""tessera: Spark-native batch and streaming jobs.

Word counting over text collections; profiling, cleaning, scaling and
correlation pruning of labelled catalogues; tuning and evaluation of binary
classifiers; table post-processing of image-model outputs (boxes, masks,
pixels); running counters, sustained alerts and health states over event logs
and streams; and ingestion and search of LDIF directory exports.

Every public function takes and returns Spark DataFrames (or takes a session
and a folder of tables) and never creates a session of its own.
"""

__version__ = "0.1.0"
