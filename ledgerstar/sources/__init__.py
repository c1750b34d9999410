"""Jobs that verify and load downloaded workbooks."""
