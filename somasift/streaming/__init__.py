"""Streaming jobs that process call, curation and normal sample files as they arrive.

Late rows are always processed, so no job uses a watermark or evicts state.
Results do not depend on arrival order, micro-batch boundaries or restarts.
"""
