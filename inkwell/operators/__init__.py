"""DataFrame operators over tagged articles (a table with ``outlet`` and ``content``)."""
