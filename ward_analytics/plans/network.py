"""Care network: doctors and patients connected through assignments and attendances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ward_analytics.operators.graph import connected_components
from ward_analytics.sources.hospital import Hospital


def care_edges(h: Hospital) -> DataFrame:
    """Undirected doctor-patient edges: (patient, doc_id) of outpatient and attendance rows."""
    return (h.class1_patient.select(F.col("p1_id").alias("a"), F.col("doc_id").alias("b"))
            .unionByName(h.attends.select(F.col("p2_id").alias("a"), F.col("doc_id").alias("b"))))


def care_network_components(h: Hospital) -> DataFrame:
    """Each doctor or patient on an edge with its component (smallest connected id)."""
    return connected_components(care_edges(h), "a", "b")
