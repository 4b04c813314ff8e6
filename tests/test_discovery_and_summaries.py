"""Candidate phrases, consolidation of runs and extractive summaries."""

import datetime as dt
import random

import pytest
from callsight.operators.summarize import summarize_text


def test_summary_picks_richest_sentences_in_order():
    text = "Battery died. The battery is hot! Nice day.\nBattery again and hot again."
    stop = frozenset({"the", "is", "and"})
    assert summarize_text(text, stop, 2) == "The battery is hot! Battery again and hot again."
    assert summarize_text("One. Two.", stop, 2) == "One. Two."
