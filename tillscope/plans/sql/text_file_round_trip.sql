SELECT * FROM shop_sessions
