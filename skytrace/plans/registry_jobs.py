"""Training again as data grows, with every run kept as a version in the model registry."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F
from ..sources import registry
from ..sources.tables import cut_lineage, new_work_dir

# 2026-03-11, 2026-03-13 and 2026-03-15, 00:00 UTC
CUTOFFS_S = (1773187200, 1773360000, 1773532800)
LABEL = "contrail_formation"
#: Trees shuffle the statistics of each of their nodes once per partition of the training rows. So
#: these make no more partitions than there are cores, until each holds this many rows.
ROWS_PER_PARTITION = 500_000
