"""Column expressions shared by every job: dates, numbers and sales validation rules."""
