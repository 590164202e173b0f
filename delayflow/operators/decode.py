"""Decode landed messages into typed rows and a quarantine of refused ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayflow.functions import codec
from delayflow.sources.tables import distinct_messages

OBSERVATION_COLUMNS = ["msg_partition", "msg_offset", "batch_id", *codec.OBSERVATION_FIELD_NAMES]
TRAINING_COLUMNS = ["msg_partition", "msg_offset", "batch_id", "label", "features"]
REJECT_COLUMNS = ["msg_partition", "msg_offset", "batch_id", "reason", "payload"]


def _parsed_once(messages: DataFrame, keys: list[str], parsed, name: str = codec.PARSED) -> DataFrame:
    """Attach the parsed payload as a generator output.

    Catalyst substitutes a projected expression into every filter and column
    that reads it, which would parse the payload once per field. A generator's
    output is never substituted back, so the payload is parsed exactly once;
    the field checks above it stay in ordinary generated code.
    """
    return messages.select(*keys, F.inline(F.array(F.struct(parsed.alias(name)))))


def parse_observations(messages: DataFrame, carried: tuple[str, ...] = (), sent: tuple[str, ...] = ()) -> DataFrame:
    """Messages with their 18 decoded fields and a reason column (null when accepted); ``carried`` columns stay.

    For each field in ``sent`` there is a column ``sent_`` and its name: the value, or null where the payload has none.

    A payload whose fields have their types is parsed once. Any other is parsed
    again into a struct of field texts; every check is a cast or comparison
    inside the JVM, so decoding is one narrow projection.
    """
    keys = ["msg_partition", "msg_offset", "batch_id", "payload", *carried]
    payload, typed = F.col("payload"), F.col(codec.TYPED)
    texts = F.struct(codec.parse_object(payload, codec.OBSERVATION_FIELD_NAMES).alias("texts"))
    # The check has a column of its own: as part of a generator it would be interpreted, not compiled.
    checked = _parsed_once(messages, keys, codec.parse_typed(payload), codec.TYPED) \
        .withColumn(codec.PLAIN, codec.is_plain(payload, typed))
    parsed = _parsed_once(checked, [*keys, codec.TYPED], F.when(~F.col(codec.PLAIN), texts))
    plain, j = F.col(codec.PARSED).isNull(), F.col(codec.PARSED).getField("texts")
    lenient, ok_all = codec.observation_columns(j)
    values = [F.when(plain, value).otherwise(other).alias(name) for name, value, other in
              zip(codec.OBSERVATION_FIELD_NAMES, codec.plain_columns(typed), lenient)]
    reason = F.when(~plain, codec.observation_reason(codec.not_object(payload, j), ok_all))
    held = [F.when(F.when(plain, typed.getField(name).isNotNull()).otherwise(j.getField(name).isNotNull()), value)
            .alias(f"sent_{name}") for name, value in zip(codec.OBSERVATION_FIELD_NAMES, values) if name in sent]
    return parsed.select(*keys, *values, *held, reason.alias("reason"))


def decode_observations(messages: DataFrame, carried: tuple[str, ...] = (), sent: tuple[str, ...] = ()) -> DataFrame:
    """Accepted observation messages: key columns, batch_id and the 18 typed fields, one row per message.

    Landing copies are dropped after decoding, so the shuffle carries typed
    columns rather than raw payloads.
    """
    accepted = parse_observations(messages, carried, sent).where(F.col("reason").isNull()) \
        .select(*OBSERVATION_COLUMNS, *carried, *[f"sent_{name}" for name in sent])
    return distinct_messages(accepted)


def observation_rejects(messages: DataFrame) -> DataFrame:
    """Refused observation messages with their reason and the payload unchanged, one row per message."""
    return distinct_messages(parse_observations(messages).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS))


def parse_training(messages: DataFrame) -> DataFrame:
    """Training messages with label, features and a reason column (null when accepted)."""
    keys = ["msg_partition", "msg_offset", "batch_id", "payload"]
    parsed = _parsed_once(messages, keys, codec.parse_object(F.col("payload"), ("label", "features")))
    j = F.col(codec.PARSED)
    label, features, reason = codec.training_columns(j, codec.not_object(F.col("payload"), j))
    return parsed.select(*keys, label.alias("label"), features.alias("features"), reason.alias("reason"))


def decode_training(messages: DataFrame) -> DataFrame:
    """Accepted training messages as (label, nine-element features), one row per message."""
    return distinct_messages(parse_training(messages).where(F.col("reason").isNull()).select(*TRAINING_COLUMNS))


def training_rejects(messages: DataFrame) -> DataFrame:
    """Refused training messages with their reason and the payload unchanged, one row per message."""
    return distinct_messages(parse_training(messages).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS))
