"""Test that joining findings to documents does not shuffle the unmatched documents."""

from pyspark.sql import functions as F

from clickweir.llm.rows import document_key, join_findings
from clickweir.session import overridden
from clickweir.workspace import materialize
from tests.llm.support import NO_BROADCAST
from tests.support import collect_plan_metric


def test_only_documents_with_findings_are_shuffled(spark):
    docs = spark.range(5_000).selectExpr("id AS doc_id", "string(id) AS text")
    findings = materialize(
        docs.filter("doc_id < 50").select(document_key(), F.lit(1).alias("n"))
    )
    with overridden(spark, NO_BROADCAST):
        joined = join_findings(docs, findings)
        assert (
            max(collect_plan_metric(joined, "Exchange", "shuffleRecordsWritten")) == 50
        )
    assert joined.agg(F.count("*"), F.count("n")).first() == (5_000, 50)
