"""DataFrame transformations: pipeline stages from frames to views, and their shared primitives.

Input may be heavily skewed towards one symbol, second or duplicated row. The primitives in
``joins``, ``ranking``, ``scans`` and ``recurrences`` therefore never process a whole symbol in one
task: they operate on bounded-size blocks and exchange only summaries between blocks.
"""
