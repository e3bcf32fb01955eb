"""Jobs that build and maintain the silver and gold tables of the retail data lake."""
