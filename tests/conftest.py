import pyarrow.parquet as pq
import pytest

from larder.runtime import build_session
from tests.awkward import write_edge_case_tables
from tests.support import sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On small tables, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("larder tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Realistic tables with a typical, low rate of dirty records."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small edge-case tables with frequent ties, duplicates, nulls and invalid values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_blocks(spark):
    """Disable AQE coalescing so tiny inputs span all shuffle partitions, as large ones would."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def small_tasks(spark):
    """An isolated session configured for two cores and a few kilobytes of data per task."""
    session = spark.newSession()
    session.conf.set("spark.larder.taskBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    return session


@pytest.fixture(scope="session")
def long_feed(tmp_path_factory):
    """Small tables plus 8,000 synthetic sales rows (7,000 distinct IDs) in row groups of 100."""
    keys = dict(product_id="P", store_id="T", supplier_id="S", warehouse_id="W")
    dim_row = dict(
        keys, unit_cost=1, selling_price=2, region="West", capacity_units=10**6
    )
    dim_row |= dict(supplier_region="West", supplier_rating=4, performance_tier="Good")
    base_fact = dict(keys, date_id=20250106, date="2025-01-06")
    sale = dict(
        base_fact,
        quantity_sold=1,
        unit_price=2,
        discount=0,
        sales_amount=2,
        promotion_flag=0,
    )
    date_columns = ["shipment_date", "expected_delivery_date", "actual_delivery_date"]
    quantity_columns = ["ordered_quantity", "quantity_shipped", "quantity_delivered"]
    shipment = (
        keys
        | dict.fromkeys(date_columns, base_fact["date"])
        | dict.fromkeys(quantity_columns, 9)
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("long_feed"),
        **dict.fromkeys(
            ["dim_product", "dim_store", "dim_supplier", "dim_warehouse"], [dim_row]
        ),
        fact_sales=[dict(sale, sale_id=f"S{number % 7000}") for number in range(8000)],
        fact_inventory=[
            dict(base_fact, inventory_id="I", demand_units=9, closing_stock=0)
        ],
        fact_shipments=[dict(shipment, shipment_id="L", damage_units=0)],
    )
    path = f"{data_dir}/fact_sales.parquet"
    pq.write_table(
        pq.read_table(path), path, row_group_size=100, write_statistics=False
    )
    return data_dir
