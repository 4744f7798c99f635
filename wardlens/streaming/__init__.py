"""Tables updated incrementally from streams or batch deliveries.

Chart events and diagnosis codes can arrive months late and must still be included, so no job drops
rows by watermark. Results are independent of arrival order, batch boundaries and restarts.
"""
