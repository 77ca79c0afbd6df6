"""Schemas for the stored and raw data. Ids are strings because they exceed double precision."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()
LONG = LongType()
STRING_ARRAY = ArrayType(STRING)

# Partition columns of a history table: the UTC date of a row, and the load that wrote it.
PARTITION_DATE = "snapshot_date"
LOAD_ID = "load_id"


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


VOICE_USERS_SCHEMA = make_schema(
    datetime=TIMESTAMP,
    user_id=STRING,
    server_id=STRING,
    voice_name=STRING,
    voice_id=STRING,
)

USER_ACTIVITY_SCHEMA = make_schema(
    datetime=TIMESTAMP, user_id=STRING, user_activity_name=STRING
)

SERVER_INFO_SCHEMA = make_schema(
    datetime=TIMESTAMP, server_id=STRING, member_count=LONG
)

SERVER_METADATA_SCHEMA = make_schema(
    datetime=TIMESTAMP,
    server_id=STRING,
    server_name=STRING,
    language=STRING,
    created_at=TIMESTAMP,
    vanity_url=STRING,
    owner_id=STRING,
)

SERVER_FULL_INFO_SCHEMA = StructType(
    [
        *SERVER_METADATA_SCHEMA,
        *make_schema(season=IntegerType(), faction=STRING, clan_name=STRING),
    ]
)

USER_GUILD_SCHEMA = make_schema(
    datetime=TIMESTAMP,
    user_id=STRING,
    server_id=STRING,
    user_name=STRING,
    user_display_name=STRING,
    avatar=STRING,
    user_role_name=STRING,
    created_at=TIMESTAMP,
    joined_at=TIMESTAMP,
    flags=STRING,
    boosting_since=TIMESTAMP,
)

ROSTER_FILES_SCHEMA = make_schema(file_name=STRING, run_at=TIMESTAMP, file_text=STRING)

SERVER_POLLS_SCHEMA = make_schema(
    feed=STRING,
    datetime=STRING,
    server_id=STRING,
    server_name=STRING,
    member_count=LONG,
    locale=STRING,
    created_at=TIMESTAMP,
    vanity_url=STRING,
    owner_id=STRING,
    channels_json=STRING,
    voice_states=ArrayType(make_schema(channel_id=STRING, member_ids=STRING_ARRAY)),
    members=ArrayType(
        make_schema(
            user_id=STRING, activities=ArrayType(make_schema(type=STRING, name=STRING))
        )
    ),
    landed_at=TIMESTAMP,
)

TRACKED_SERVERS_SCHEMA = make_schema(feed=STRING, server_id=STRING)

STORED_TABLE_SCHEMAS = {
    "voice_users": VOICE_USERS_SCHEMA,
    "user_activity": USER_ACTIVITY_SCHEMA,
    "server_info": SERVER_INFO_SCHEMA,
    "server_full_info": SERVER_FULL_INFO_SCHEMA,
    "user_guild": USER_GUILD_SCHEMA,
}

RAW_TABLE_SCHEMAS = {
    "roster_files": ROSTER_FILES_SCHEMA,
    "server_polls": SERVER_POLLS_SCHEMA,
    "tracked_servers": TRACKED_SERVERS_SCHEMA,
}
