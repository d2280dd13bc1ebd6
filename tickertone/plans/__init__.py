"""End-to-end jobs that write tables. Each can be safely interrupted at any point and restarted."""
