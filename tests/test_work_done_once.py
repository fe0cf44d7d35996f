"""Jobs read stored rows where they need the same ones several times."""

import os

import pyarrow.dataset
import pytest

from tillslip import blocks as B
from tillslip import queries as Q
from tillslip.plans import learn, pipeline
from tillslip.plans.model import Warehouse
from tillslip.sources.raw import EXPORT_TABLES


class Seen(Exception):
    """Ends a job once it has shown what it reads."""


def files_read(monkeypatch, module, name, job, spark, data_dir, table=lambda given: given):
    def show(given, *_):
        raise Seen(table(given).inputFiles())

    monkeypatch.setattr(module, name, show)
    with pytest.raises(Seen) as seen:
        job(spark, os.path.join(data_dir, "sf0.001"))
    return seen.value.args[0]


def test_training_reads_stored_features(spark, data_dir, monkeypatch):
    files = files_read(monkeypatch, learn, "train_rejection_model", Q.predict_receipt_rejection, spark, data_dir)
    assert files and all("/rejection_features-" in f for f in files)


def test_keyed_tables_are_loaded_from_parsed_lines(spark, data_dir, monkeypatch):
    files = files_read(monkeypatch, pipeline, "load_keyed", B.enforce_keys, spark, data_dir)
    assert files and all("/parsed-" in f for f in files)


def test_a_refresh_exports_stored_cleaned_rows(spark, data_dir, monkeypatch):
    files = files_read(monkeypatch, pipeline, "write_clean_export", B.run_pipeline, spark, data_dir)
    assert files and all("/cleaned/" in f for f in files)


def test_parsed_documents_are_stored_whole(spark, tmp_path):
    # A line made up for the test.
    lines = spark.createDataFrame([(None, '{"_id": {"$oid": "r"}, "userId": "u"}')], "exported_at timestamp, doc string")
    Warehouse.from_raw(spark, lines, lines, lines).write_parsed(str(tmp_path))
    for export in EXPORT_TABLES:
        stored = pyarrow.dataset.dataset(f"{tmp_path}/{export}", format="parquet").schema.field("v").type
        assert {field.name for field in stored} == {"value", "metadata"}
