"""Preparing text corpora for language-model training.

Language identification, quality rules, toxicity scores, near-duplicate and
repeated-passage removal, tokenisation, packing, chat formatting and vector
search. Operators take DataFrames and return DataFrames; each module's thin
query function applies its operator to a folder of tables.
"""

from patrolstat.functions import ship_by_value

ship_by_value(__name__)
