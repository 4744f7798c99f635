"""Time series jobs for vital signs.

Chart data can be heavily skewed toward stays with a device feed, so no job sorts a whole series of
readings in one task. Readings are sorted within time slices, and only one aggregated row per slice
or hour is sorted across the whole stay. For jobs that take a ``slice_width``, a smaller value
spreads high-frequency data over more partitions without changing the result.
"""
