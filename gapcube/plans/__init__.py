"""Multi-step jobs that modify a warehouse. Each can be interrupted at any point and safely rerun."""
