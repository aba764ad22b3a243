"""Structured Streaming jobs over files that keep landing in a folder.

Every job reads its landing folder with a declared schema through the file source, keeps its
progress in a checkpoint folder (a restart reads only files not yet processed), and runs with
``availableNow`` or a processing-time trigger. Sinks are written so that a replayed micro-batch
overwrites what it wrote before instead of adding to it.
"""
