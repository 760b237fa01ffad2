"""Batch jobs that publish to a store. Each can be interrupted at any point and safely rerun."""
