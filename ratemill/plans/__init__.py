"""Batch jobs that read and write a :class:`~ratemill.sources.warehouse.Warehouse`.

Every job is restartable: if it is interrupted at any point and rerun with the same arguments, it produces the
same tables as an uninterrupted run.
"""
