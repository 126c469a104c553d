"""Input table schemas. All timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "messages": _build_schema(
        message_id=_STRING,
        direction=_STRING,
        phone_number=_STRING,
        message=_STRING,
        received_at=_TIMESTAMP,
        read_at=_TIMESTAMP,
        status=_STRING,
        source=_STRING,
    ),
    "contacts": _build_schema(phone_number=_STRING, name=_STRING),
    "send_requests": _build_schema(
        request_id=LongType(),
        phone=_STRING,
        message=_STRING,
        user_approved=BooleanType(),
        requested_at=_TIMESTAMP,
    ),
    "receipts": _build_schema(
        request_id=LongType(),
        http_status=IntegerType(),
        status_text=_STRING,
        body=_STRING,
        completed_at=_TIMESTAMP,
    ),
    "read_requests": _build_schema(phone=_STRING, requested_at=_TIMESTAMP),
    "thread_requests": _build_schema(phone=_STRING, max_messages=IntegerType()),
    "tool_calls": _build_schema(
        call_id=LongType(), called_at=_TIMESTAMP, tool=_STRING, arguments=_STRING
    ),
    "call_receipts": _build_schema(
        call_id=LongType(),
        http_status=IntegerType(),
        status_text=_STRING,
        body=_STRING,
        completed_at=_TIMESTAMP,
    ),
    "gateway_events": _build_schema(
        event_id=LongType(),
        event_type=_STRING,
        occurred_at=_TIMESTAMP,
        arrived_at=_TIMESTAMP,
        payload=_STRING,
    ),
    "sender_labels": _build_schema(phone_number=_STRING, kind=_STRING),
}

MESSAGE_COLUMNS = tuple(SCHEMAS["messages"].names)


def validate_schema(table: str, actual_schema: StructType) -> StructType:
    """Return the declared schema of ``table`` followed by any extra columns in ``actual_schema``.

    Raises ``SchemaError`` listing every declared column that is missing or has the wrong type.
    """
    expected_schema = SCHEMAS[table]
    errors = []
    for field in expected_schema:
        if field.name not in actual_schema.names:
            errors.append(f"{field.name} is missing")
        elif actual_schema[field.name].dataType != field.dataType:
            actual_type = actual_schema[field.name].dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"Table {table} cannot be used: {'; '.join(errors)}")
    extra_fields = [
        field for field in actual_schema if field.name not in expected_schema.names
    ]
    return StructType([*expected_schema, *extra_fields])
