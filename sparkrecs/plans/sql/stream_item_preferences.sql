-- The preference table the stream keeps current: distinct events per (user, goods).
{item_preferences}
