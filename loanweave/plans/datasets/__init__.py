"""Jobs that convert, downcast, sample and subset the raw tables as one dataset."""
