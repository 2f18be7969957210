"""Structured Streaming jobs that update stored tables as files arrive.

Any date can be restated at any time, so late data is never dropped. Every job produces the same
tables regardless of arrival order, micro-batch boundaries or restarts.
"""
