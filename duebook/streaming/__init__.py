"""Tables updated incrementally with Structured Streaming.

Notices can arrive weeks late and must still be counted, so these jobs never set a watermark or
drop late data.
"""
