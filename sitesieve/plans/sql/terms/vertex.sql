[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[ \t\r\n]+[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[ \t\r\n]*
