"""Record layouts.  Topic tables carry bytes; typed records are applied on read."""

# The landed record envelope: one row per record of a topic partition.
ENVELOPE = ("key BINARY, value BINARY, topic STRING, partition INT, "
            "offset BIGINT, timestamp TIMESTAMP")

# JSON value layouts.  Numbers and times are read as text so that quoted
# numbers, epoch milliseconds and date arrays can be interpreted afterwards.
TRANSACTION_JSON = ("firstName STRING, lastName STRING, customerId STRING, "
                    "creditCardNumber STRING, itemPurchased STRING, department STRING, "
                    "quantity STRING, price STRING, purchaseDate STRING, zipCode STRING")
SALE_JSON = "userName STRING, department STRING, saleAmount STRING, totalSalesAmount STRING"
MESSAGE_JSON = "sender STRING, recipient STRING, sentAt STRING, message STRING"

# Typed layouts of decoded records.
INPUT_MESSAGE = "sender STRING, recipient STRING, sentAt TIMESTAMP_NTZ, message STRING"
ORDER = "orderId BIGINT, productId BIGINT, productNum INT, orderAmount DOUBLE"
