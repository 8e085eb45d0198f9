"""What single jobs drop is written to rejects, with stage and reason."""

import glob

from shredline.plans import documents
from shredline.session import shared_dir


def rejects(spark, name):
    folder = max(glob.glob(f"{shared_dir(spark)}/shredline-runs/{name}-*/rejects"))
    return spark.read.parquet(folder)


def test_every_message_is_a_document_a_control_message_or_a_reject(spark, small_dir):
    kept = documents.parse_documents(spark, small_dir).count()
    dropped = rejects(spark, "parse-documents").collect()
    control = documents.split_control_messages(spark, small_dir).where("kind = 'control'").count()
    assert kept + len(dropped) + control == spark.read.parquet(f"{small_dir}/customer_messages.parquet").count()
    assert {r.stage for r in dropped} == {"parse"} and {r.reason for r in dropped} <= {"bad_utf8", "bad_json", "not_object"}


def test_documents_without_tables_are_rejected(spark, small_dir):
    kept = {r.seq for r in documents.route_document_type(spark, small_dir).collect()}
    dropped = {r.seq for r in rejects(spark, "route-documents").where("stage = 'route'").collect()}
    assert dropped and not kept & dropped
    assert kept | dropped == {r.seq for r in documents.parse_documents(spark, small_dir).collect()}
