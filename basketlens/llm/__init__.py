"""Prepare a text corpus for language-model training: filter, deduplicate, mix, pack and shard.

Document tables have a BIGINT `doc_id` column and a `text` column. Unless documented otherwise,
operators treat null text as an empty string, return one output row per input row, ignore extra
columns regardless of their names, and return an empty result for empty input.
"""

import sys

from basketlens.session import register_modules_by_value

register_modules_by_value(sys.modules[__name__])
