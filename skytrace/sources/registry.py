"""Model registry: numbered versions of one model, each with a status.

Layout of a registry:
  <home>/models/<id>/     a fitted pipeline, written once and never changed
  <home>/commits/<n>      all versions with their statuses after the n-th change, as JSON

A version and the status changes it brings about are one commit, so a reader never finds two
versions in production, or none while they change places. Earlier commits stay as the record of
what served when."""

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

PRODUCTION, ARCHIVED, REJECTED = "production", "archived", "rejected"
