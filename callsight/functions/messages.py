"""Request values for hosted chat models: message arrays and options."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Instruction sent with every transcript that needs translation.
TRANSLATE_INSTRUCTION = ("Translate the transcript into English, maintaining the structure of the "
                         "conversation.")


def chat_messages(system: str | Column, user: Column) -> Column:
    """array<struct<role, content>>: the system instruction, then the user text."""
    system_col = F.lit(system) if isinstance(system, str) else system
    return F.array(
        F.struct(F.lit("system").alias("role"), system_col.alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content")))


def empty_options() -> Column:
    """An empty map<string, string> of call options (never NULL)."""
    return F.create_map().cast("map<string,string>")
