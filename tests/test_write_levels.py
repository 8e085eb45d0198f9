"""Which tables an ingest batch may write at once."""

from shredline.plans import inputs
from shredline.plans.ingest import write_levels
from shredline.session import in_parallel


def test_a_table_is_written_after_the_earlier_tables_it_refers_to(spark, small_dir):
    spec = inputs.mapping(spark, small_dir)
    tables = spec.tables_for(inputs.CUSTOMER)
    levels = [[t.name for t in level] for level in write_levels(spec, tables)]
    assert levels[0][0] == "Customers"
    assert sorted(sum(levels, [])) == sorted(t.name for t in tables)
    at = {name: n for n, level in enumerate(levels) for name in level}
    assert all(at[t.name] > at[t.parent_table] for t in tables if t.parent_table)


def test_a_table_without_a_parent_keeps_its_place(spark, small_dir):
    spec = inputs.mapping(spark, small_dir)
    levels = [[t.name for t in level] for level in write_levels(spec, spec.tables_for(inputs.PRODUCT))]
    assert levels == [["ProductsProfile"], ["ProductFeatures"], ["Manufacturers"]]


def test_parallel_jobs_answer_in_order(spark):
    assert in_parallel(spark, lambda n: spark.range(n).count(), [3, 0, 5]) == [3, 0, 5]
    assert in_parallel(spark, lambda n: n, []) == []
