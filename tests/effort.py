"""Collect Spark execution metrics for a block of test code from the session's status store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class QueryMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    plan_nodes: list[str] = field(default_factory=list)

    def scans_of(self, file_name: str) -> int:
        return sum(
            node.startswith("FileScan") and file_name in node
            for node in self.plan_nodes
        )


def _iter_scala_seq(sequence) -> Iterator:
    iterator = sequence.iterator()
    while iterator.hasNext():
        yield iterator.next()


@contextmanager
def effort(spark: SparkSession) -> Iterator[QueryMetrics]:
    """Capture metrics for the Spark jobs run in this context. The yielded object is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = QueryMetrics()
    sc.setJobGroup(job_group, job_group)
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    sql_store = spark._jsparkSession.sharedState().statusStore()
    metrics.jobs = len(tracker.getJobIdsForGroup(job_group))
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()
            metrics.bytes_shuffled += stage.shuffleWriteBytes()
    for query in _iter_scala_seq(sql_store.executionsList()):
        if query.description() == job_group:
            metrics.plan_nodes += (
                node.desc()
                for node in _iter_scala_seq(
                    sql_store.planGraph(query.executionId()).allNodes()
                )
            )
