"""Operators for preparing language-model training text: deduplication, filtering, scoring, packing, output.

Each module holds one operator; ``queries`` applies them to whole tables with production settings.
Text is read from Arrow buffers with numpy inside tasks (``text``), while Spark partitions,
shuffles and joins the rows.
"""
