"""Explicit schemas for the order document and every named table."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def struct_type(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas`` followed by nullable ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def with_field_types(schema: StructType, overrides: StructType) -> StructType:
    """Return ``schema`` with the field types from ``overrides`` applied."""
    return struct_type(
        **{field.name: field.dataType for field in [*schema, *overrides]}
    )


# ``quantity`` counts line items in ORDER and units in LINE. Order, line item and delivery IDs
# reset whenever the producer restarts, so only ``doc_id`` uniquely identifies a document.
ORDER = struct_type(
    order_id=LONG,
    user_id=LONG,
    order_time=TEXT,
    total_amount=DOUBLE,
    discount=DOUBLE,
    quantity=INT,
    payment_type=TEXT,
)
LINE = struct_type(
    order_item_id=LONG, order_id=LONG, product_id=LONG, quantity=INT, price=DOUBLE
)
LINES = ArrayType(LINE)
DELIVERY = struct_type(
    delivery_id=LONG,
    order_id=LONG,
    status=TEXT,
    expected_time=TEXT,
    actual_time=TEXT,
    courier_id=LONG,
)

# ``order`` is a reserved word in SQL, so tables store that field as ``order_info``.
WIRE_DOCUMENT = struct_type(order=ORDER, order_items=LINES, delivery=DELIVERY)
DOCUMENT = struct_type(order_info=ORDER, order_items=LINES, delivery=DELIVERY)
WIRE_NAMES = {"doc_id": "_id", "order_info": "order"}
STORED_NAMES = {wire: stored for stored, wire in WIRE_NAMES.items()}

# Enum values sent by the producer.
PAYMENT_TYPES = ("Credit Card", "Wallet", "Cash")
PENDING, SHIPPED, DELIVERED = STATUSES = ("Pending", "Shipped", "Delivered")

STORED_ORDER = struct_type(
    struct_type(doc_id=TEXT), DOCUMENT, order_date=DATE, archived=BOOLEAN
)
WIRE_ORDER = struct_type(
    struct_type(_id=TEXT), WIRE_DOCUMENT, order_date=DATE, archived=BOOLEAN
)
POSITION = struct_type(msg_partition=INT, msg_offset=LONG)
LIVE_ORDER = struct_type(STORED_ORDER, POSITION, run_no=INT)
MESSAGE = struct_type(POSITION, msg_time=TIME, value=BinaryType())
QUARANTINED_MESSAGE = struct_type(MESSAGE, doc_id=TEXT, outcome=TEXT)
SUMMARY = struct_type(
    summary_id=TEXT,
    total_orders=LONG,
    total_value=DOUBLE,
    avg_value=DOUBLE,
    min_value=DOUBLE,
    max_value=DOUBLE,
    archive_date=DATE,
)
PANEL_ROW = struct_type(panel=TEXT, label=TEXT, amount=DOUBLE)
TEXT_LINE = struct_type(file_name=TEXT, line_no=LONG, line_text=TEXT)
REJECTED_LINE = struct_type(TEXT_LINE, fault=TEXT)

# The first column of each dimension is its key.
DIMENSIONS = {
    "users": struct_type(
        user_id=LONG, name=TEXT, email=TEXT, location=TEXT, age=INT, signup_date=DATE
    ),
    "products": struct_type(
        product_id=LONG,
        name=TEXT,
        category=TEXT,
        price=DOUBLE,
        cost=DOUBLE,
        warehouse_id=LONG,
    ),
    "inventory": struct_type(
        product_id=LONG, warehouse_id=LONG, stock_quantity=INT, last_restock_time=TIME
    ),
    "couriers": struct_type(courier_id=LONG, name=TEXT, region=TEXT, rating=DOUBLE),
    "warehouses": struct_type(
        warehouse_id=LONG, location=TEXT, capacity=INT, manager_id=LONG
    ),
}

TABLES = {
    "order_messages": MESSAGE,
    "live_orders": STORED_ORDER,
    "archived_orders": struct_type(struct_type(doc_id=TEXT), DOCUMENT, order_date=DATE),
    "archive_summaries": SUMMARY,
    "order_csv_lines": TEXT_LINE,
    "dimension_csv_lines": struct_type(TEXT_LINE, dim_name=TEXT),
    **DIMENSIONS,
}


def to_wire_schema(schema: StructType) -> StructType:
    """Derive the message schema from the ``schema`` of a stored order table."""
    return struct_type(
        **{WIRE_NAMES.get(name, name): schema[name].dataType for name in DOCUMENT.names}
    )
